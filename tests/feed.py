"""Builders for small test feeds. All people, addresses and credentials are synthetic."""

import hashlib
import json
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starloom.model import COMMIT_SCHEMA, RESPONSE_SCHEMA, TABLES, TOPIC_SCHEMA
from starloom.sources.tables import stream_parquet

ABSENT = object()
START = datetime(2024, 12, 21, 23, 0, tzinfo=UTC)
DATASET_SCHEMAS = {
    "api_responses": RESPONSE_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "offset_commits": COMMIT_SCHEMA,
    **{f"stored_{table.name}": table.schema for table in TABLES},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return `START` plus the given number of seconds."""
    return START + timedelta(seconds=seconds)


def _without_absent(fields: dict) -> dict:
    return {
        name: _without_absent(value) if isinstance(value, dict) else value
        for name, value in fields.items()
        if value is not ABSENT
    }


def record(n: int = 0, **overrides) -> dict:
    """Build a valid flat profile for user `n` and apply `overrides`. Fields set to `ABSENT` are omitted."""
    salted_password = f"secret{n}pepper".encode()
    fields = {
        "user_id": f"u{n}",
        "dob_id": f"d{n}",
        "registered_id": f"r{n}",
        "location_id": f"l{n}",
        "login_id": f"u{n}",
        "contact_id": f"c{n}",
        "gender": "female",
        "nationality": "XA",
        "street": f"{n} Rue Émile",
        "city": "Harbourton",
        "state": "North",
        "country": "Examplia",
        "postcode": "01234",
        "coordinates_latitude": "48.8600",
        "coordinates_longitude": "2.3400",
        "phone": f"555-{n:04d}",
        "cell": f"556-{n:04d}",
        "email": f"user{n}@example.com",
        "username": f"user{n}",
        "password": f"secret{n}",
        "salt": "pepper",
        **{
            name: hashlib.new(name, salted_password).hexdigest()
            for name in ("md5", "sha1", "sha256")
        },
        "registered_date": f"2010-12-31T23:30:00.{n % 1000:03d}Z",
        "years_since_registration": 15,
        "dob": f"1990-05-17T00:15:00.{n % 1000:03d}Z",
        "age": 34,
    }
    return _without_absent(fields | overrides)


def profile(n: int = 0, **overrides) -> dict:
    """Build the nested API profile for user `n`. Overrides use flat field names; the street uses `number` and `name`."""
    flat_record = record(n, **{"number": n, "name": "Rue Émile", **overrides})

    def select_fields(*names: str, **aliases: str) -> dict:
        return {
            name: flat_record.get(source, ABSENT)
            for name, source in (dict(zip(names, names)) | aliases).items()
        }

    location = {
        "street": select_fields("number", "name"),
        **select_fields("city", "state", "country", "postcode"),
        "coordinates": select_fields(
            latitude="coordinates_latitude", longitude="coordinates_longitude"
        ),
    }
    nested_record = {
        **select_fields("gender", "email", "phone", "cell", nat="nationality"),
        "location": location,
        "login": select_fields(
            "username", "password", "salt", "md5", "sha1", "sha256", uuid="user_id"
        ),
        "dob": select_fields("age", date="dob"),
        "registered": select_fields(date="registered_date"),
    }
    return _without_absent(nested_record)


def body(*results: object) -> str:
    return json.dumps({"results": results, "info": {"page": 1}}, ensure_ascii=False)


def make_response(
    response_id: int,
    content: dict | str | None,
    seconds: float = 0,
    run: int = 1,
    status: int | None = 200,
):
    """Build an API response row. A dict is wrapped as the only result; other content is used as the raw body."""
    text = body(content) if isinstance(content, dict) else content
    return {
        "response_id": response_id,
        "run_id": run,
        "fetched_at": timestamp_at(seconds),
        "http_status": status,
        "body": text,
    }


def make_message(
    offset: int,
    value: dict | bytes | None,
    seconds: float | None = None,
    partition: int = 0,
    key: bytes | None = None,
):
    """Build a topic message row timestamped `seconds` after `START`. `seconds` defaults to `offset`."""
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "topic": "users_created",
        "msg_timestamp": timestamp_at(offset if seconds is None else seconds),
        "timestamp_type": 0,
        "msg_key": key,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


def make_commit(commit_id: int, partition: int, next_offset: int):
    return {
        "commit_id": commit_id,
        "msg_partition": partition,
        "next_offset": next_offset,
        "committed_at": START,
    }


def _to_arrow_table(rows: Sequence[dict], schema: dict[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def make_df(
    spark: SparkSession, rows: Sequence[dict], schema: dict[str, str]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, RESPONSE_SCHEMA)


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, TOPIC_SCHEMA)


def write_dataset(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write a dataset with the given rows and return its path. Unspecified tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect `columns` (default: all) as a multiset: scalars if one column is given, otherwise tuples."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


class LandingZone:
    """A source directory for a file stream. Each call to `land` writes one Parquet file."""

    def __init__(self, spark: SparkSession, folder: Path, schema: dict[str, str]):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def land(self, *rows: dict) -> None:
        pq.write_table(
            _to_arrow_table(rows, self.schema),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        return stream_parquet(self.spark, str(self.folder), self.schema, max_files)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    latest_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for path in (checkpoint / "commits").iterdir():
        if path.name in (str(latest_batch_id), f".{latest_batch_id}.crc"):
            path.unlink()
