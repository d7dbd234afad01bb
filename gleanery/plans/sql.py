"""DuckDB SQL fragments shared by the subpackages' `sql` modules."""


def json_string(value: str, path: str) -> str:
    """Build SQL that extracts the string at `path`, or null for any other JSON type."""
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN {value} ->> '{path}' END"


def json_integer(value: str, path: str) -> str:
    """Build SQL that extracts the integer at `path`, or null for any other JSON type."""
    return f"""CASE WHEN json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({value} ->> '{path}' AS BIGINT) END"""


def json_number(value: str, path: str) -> str:
    """Build SQL that extracts the number at `path`, or null for any other JSON type."""
    return f"""CASE WHEN json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST({value} ->> '{path}' AS DOUBLE) END"""


def json_array(value: str, path: str) -> str:
    """Build SQL that extracts the array elements at `path`, or null if there is no array."""
    return f"""CASE WHEN json_type({value}, '{path}') = 'ARRAY'
        THEN json_extract({value}, '{path}[*]') END"""


def valid_json(text: str) -> str:
    """Build SQL that returns `text` if it is valid JSON, or null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def service_ctes(service: str, path: str) -> str:
    """Build two CTEs: the service's valid responses (`usable`) and their unnested `records`."""
    return f"""
    usable AS (
        SELECT *, {json_array("doc", path)} AS elements
        FROM (
            SELECT DISTINCT response_id, fetched_at, search_term, {valid_json("body")} AS doc
            FROM api_responses WHERE service = '{service}' AND status = 200
        ) WHERE doc IS NOT NULL
    ),
    records AS (
        SELECT response_id, fetched_at, search_term, unnest(elements) AS record,
            CAST(generate_subscripts(elements, 1) - 1 AS INT) AS pos
        FROM usable
    )"""


def qualify_latest(*keys: str) -> str:
    """Build a QUALIFY clause that keeps the latest record for each key."""
    return f"""QUALIFY row_number() OVER (
        PARTITION BY {", ".join(keys)} ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1"""
