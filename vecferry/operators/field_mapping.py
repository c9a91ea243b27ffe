"""Map rows to a target collection schema with different field names or types."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from vecferry.catalog import PLACEMENT_COLUMNS
from vecferry.functions.sql_text import any_of, quoted
from vecferry.groups import get_data_column_types


def match_columns(
    source_columns: Iterable[str],
    target_columns: Iterable[str],
    renames: Mapping[str, str],
) -> dict[str, str]:
    """Map each target column to its source column, omitting columns with no match.

    Columns are matched by ``renames`` (source to target), then by exact name, then by
    case-insensitive name if exactly one candidate remains.
    """
    source_columns, target_columns = list(source_columns), list(target_columns)
    available = {column: column for column in source_columns if column not in renames}
    available |= {
        renames[column]: column for column in source_columns if column in renames
    }
    matches = {
        column: available.pop(column)
        for column in target_columns
        if column in available
    }
    for column in target_columns:
        candidates = [name for name in available if name.lower() == column.lower()]
        if column not in matches and len(candidates) == 1:
            matches[column] = available.pop(candidates[0])
    return matches


def convert_columns(
    df: DataFrame, target_types: Mapping[str, str], renames: Mapping[str, str]
) -> DataFrame:
    """Rename and cast the data columns to match ``target_types`` (name to type).

    Also adds ``_original``, the input row, and ``_loses_value``, which flags a lossy conversion:
    a value has no target column or does not survive a round-trip cast.
    """
    source_types = get_data_column_types(df)
    matches = match_columns(source_types, target_types, renames)
    loss_conditions = [
        f"{quoted(source)} IS NOT NULL"
        for source in source_types
        if source not in matches.values()
    ]
    select_exprs = []
    for column, data_type in target_types.items():
        source = matches.get(column)
        cast_expr = f"try_cast({quoted(source) if source else 'NULL'} AS {data_type})"
        select_exprs.append(f"{cast_expr} AS {quoted(column)}")
        if source and source_types[source] != data_type:
            # Compare as strings so that the check also works for map columns.
            round_trip_expr = f"string(try_cast({cast_expr} AS {source_types[source]}))"
            loss_conditions.append(
                f"{round_trip_expr} IS DISTINCT FROM string({quoted(source)})"
            )
    return df.selectExpr(
        *PLACEMENT_COLUMNS,
        "struct(*) AS _original",
        f"{any_of(loss_conditions)} AS _loses_value",
        *select_exprs,
    )
