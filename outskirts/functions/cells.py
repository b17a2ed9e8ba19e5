"""SQL expressions for type inference and casting of CSV cells."""

from __future__ import annotations

# Strings that represent missing values in pandas and spreadsheet exports.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

SQL_TYPES = {
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
    "string": "string",
}
# Validate with a regex first, because Spark's casts also accept values such as "yes" and "7d".
_TYPE_PATTERNS = {
    "integer": r"^ *+[+-]?[0-9]++ *+\z",
    "float": r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z",
    "boolean": r"^(?i:true|false)\z",
}
# Infers a column's type from its value count and the counts per narrowest cell type. Empty columns default to float.
COMMON_TYPE_SQL = """CASE WHEN n_values > 0 AND n_integer = n_values THEN 'integer'
                      WHEN n_integer + n_float = n_values THEN 'float'
                      WHEN n_boolean = n_values THEN 'boolean' ELSE 'string' END"""


def replace_null_tokens(cell: str) -> str:
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"if({cell} IN ({tokens}), NULL, {cell})"


def try_cast_cell(cell: str, cell_type: str) -> str:
    """Return SQL that casts the cell to integer, float, boolean or string. Invalid values become null."""
    if cell_type == "string":
        return cell
    return f"if({cell} RLIKE r'{_TYPE_PATTERNS[cell_type]}', try_cast({cell} AS {SQL_TYPES[cell_type]}), NULL)"


def infer_cell_type(cell: str) -> str:
    """Return SQL for the name of the first type that the cell can be cast to."""
    cases = " ".join(
        f"WHEN {try_cast_cell(cell, cell_type)} IS NOT NULL THEN '{cell_type}'"
        for cell_type in _TYPE_PATTERNS
    )
    return f"CASE {cases} ELSE 'string' END"
