"""Pieces of the DuckDB reference SQL that read JSON the way the jobs decode it."""

from __future__ import annotations

# JSON value types DuckDB reports for integers, and for any number.
INTEGER_TYPES = ("BIGINT", "UBIGINT")
NUMBER_TYPES = ("BIGINT", "UBIGINT", "DOUBLE")


def json_field(path: str, sql_type: str, json_types: tuple[str, ...], guard: str | None = None) -> str:
    """``v.path`` as ``sql_type`` when its JSON type is one of ``json_types``, else null.

    ``guard`` is a condition that must hold first (such as the value being a
    JSON object), so the field is never read from text that does not parse.
    """
    kinds = ", ".join(f"'{k}'" for k in json_types)
    cond = f"json_type(v, '$.{path}') IN ({kinds})"
    if guard:
        cond = f"{guard} AND {cond}"
    return f"CASE WHEN {cond} THEN TRY_CAST(json_extract_string(v, '$.{path}') AS {sql_type}) END AS {path}"
