"""DuckDB reference queries for parsing country indicators."""

from starwright.plans.inputs import (
    INDICATOR_COLUMNS,
    NUMERIC_INDICATOR_COLUMNS,
    STRING_INDICATOR_COLUMNS,
)
from starwright.plans.staging_sql import render_for_each

_PARSE_INDICATOR = """CASE WHEN regexp_full_match({0}, ' *-?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *')
                  THEN TRY_CAST(replace({0}, ',', '.') AS DOUBLE) END"""


def indicator_values_sql(source_table: str, id_column: str) -> str:
    """Build a SELECT that unpivots indicators to id, ``place``, ``indicator_name`` and finite ``value``."""
    selects = [f"""SELECT {id_column}, {position} AS place, '{name}' AS indicator_name,
                   {f"{name}::DOUBLE" if name in NUMERIC_INDICATOR_COLUMNS else _PARSE_INDICATOR.format(name)} AS value
            FROM {source_table}""" for position, name in enumerate(INDICATOR_COLUMNS)]
    return f"SELECT * FROM ({' UNION ALL '.join(selects)}) WHERE isfinite(value)"


REVISION_VALUES = f"""
    observed AS (SELECT DISTINCT * FROM country_revisions),
    revision_values AS ({indicator_values_sql("observed", "revision_id")})"""

COUNTRY_FIGURES_PARSE = f"""
    SELECT DISTINCT revision_id, country, {render_for_each(_PARSE_INDICATOR + " AS {0}", STRING_INDICATOR_COLUMNS)},
           ({render_for_each("(r.{0} IS NOT NULL)::INT", STRING_INDICATOR_COLUMNS, " + ")}
            - {" - ".join(f"({_PARSE_INDICATOR.format('r.' + name)} IS NOT NULL)::INT" for name in STRING_INDICATOR_COLUMNS)}
           ) AS unreadable_cells
    FROM country_revisions AS r
"""
