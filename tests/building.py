"""Builders for small input tables. All test data is synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.sources.tables import SCHEMAS


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file with a table's declared schema; missing keys are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after the start of the test logs."""
    return datetime(2024, 2, 5) + timedelta(hours=hours)


def make_response(
    response_id: int, service: str, body: object, hours: float = 0, **overrides
) -> dict:
    """Build an API response row with status 200. A non-null, non-string body is serialized as JSON."""
    text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )
    row = {
        "response_id": response_id,
        "service": service,
        "fetched_at": at(hours),
        "body": text,
    }
    return {**row, "endpoint": "https://api.example", "status": 200, **overrides}


def make_product_response(response_id: int, *items: dict | None, **overrides) -> dict:
    """Build a product search response containing the given items."""
    return make_response(
        response_id,
        "product",
        {"Items": [{"Item": item} for item in items]},
        **overrides,
    )


def make_listing_html(*rooms: tuple[str, str]) -> str:
    """Build search result HTML for one building, with one (link, rent) pair per room."""
    rows = "".join(
        f'<tr class="js-cassette_link"><td><span class="cassetteitem_other-emphasis">{rent}</span>'
        f'<a class="js-cassette_link_href" href="{link}">more</a></td></tr>'
        for link, rent in rooms
    )
    return f'<div class="cassetteitem"><table>{rows}</table></div>'


def make_listing_page(page_id: int, day: int, html: str | None, **overrides) -> dict:
    """Build a listing page row with status 200 for the run on the given day of February 2024."""
    row = {
        "page_id": page_id,
        "run_date": date(2024, 2, day),
        "fetched_at": at(page_id),
    }
    return {
        **row,
        "url": f"https://rooms.example/{page_id}",
        "status": 200,
        "html": html,
        **overrides,
    }


def make_inbox_file(
    file_id: int, path: str, content: bytes = b"", response=None, **overrides
) -> dict:
    """Build an inbox file row. A non-null, non-string response is serialized as JSON."""
    text = (
        response
        if response is None or isinstance(response, str)
        else json.dumps(response)
    )
    row = {
        "file_id": file_id,
        "file_path": path,
        "modified_at": at(0),
        "content": content,
    }
    return {**row, "response": text, **overrides}


def make_chat_event(
    conv_id: int, turn: int, role: str | None, text: str | None, **overrides
) -> dict:
    """Build a chat event row."""
    return {
        "conv_id": conv_id,
        "turn": turn,
        "sent_at": at(0),
        "role": role,
        "text": text,
        **overrides,
    }


def make_random_chat(
    conv_id: int, turns: Iterable[int], clear_rate: float
) -> list[dict]:
    """Generate a conversation with nonstandard roles, empty or null messages, and clear events."""
    rng = random.Random(conv_id)
    return [
        make_chat_event(
            conv_id,
            turn,
            rng.choice(["user", "user", "assistant", "User", None]),
            rng.choice([f"turn {turn}", f"turn {turn}", "", None]),
            cleared=rng.random() < clear_rate or rng.choice([False, None]),
        )
        for turn in turns
    ]


def make_user(
    user_id: int, screen_name: str = "someone", entities: str | None = None
) -> dict:
    """Build a user profile row."""
    row = {"user_id": user_id, "screen_name": screen_name, "entities": entities}
    return {**row, "created_at": at(-user_id)}
