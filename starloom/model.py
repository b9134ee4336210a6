"""The profile data model at each pipeline stage: API response, flat message and six warehouse tables.

Schemas, DDL, projections and width checks are all derived from the declarations here.
"""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A warehouse column. `width` is the maximum length of a string column, in code points."""

    name: str
    width: int | None = None
    type: str = "string"


@dataclass(frozen=True)
class Table:
    """A warehouse table. Its first field is its primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def text_fields(self) -> list[Field]:
        return [field for field in self.fields if field.type == "string"]

    @property
    def schema(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}


def distinct_field_names(tables: Iterable[Table]) -> list[str]:
    """Return the distinct column names across `tables`, preserving order."""
    return list(dict.fromkeys(name for table in tables for name in table.columns))


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a mapping of column names to Spark types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


# The warehouse tables, with the maximum lengths of their string columns.
USER = Table(
    "user",
    (
        Field("user_id", 36),
        Field("dob_id", 255),
        Field("registered_id", 255),
        Field("location_id", 255),
        Field("login_id", 36),
        Field("contact_id", 255),
        Field("gender", 10),
        Field("nationality", 50),
    ),
)
LOCATION = Table(
    "location",
    (
        Field("location_id", 255),
        Field("street", 255),
        Field("city", 255),
        Field("state", 255),
        Field("country", 255),
        Field("postcode", 50),
        Field("coordinates_latitude", 255),
        Field("coordinates_longitude", 255),
    ),
)
CONTACT = Table(
    "contact",
    (
        Field("contact_id", 255),
        Field("phone", 20),
        Field("cell", 20),
        Field("email", 255),
    ),
)
LOGIN = Table(
    "login",
    (
        Field("login_id", 36),
        Field("username", 255),
        Field("password", 255),
        Field("salt", 255),
        Field("md5", 255),
        Field("sha1", 255),
        Field("sha256", 255),
    ),
)
REGISTER = Table(
    "register",
    (
        Field("registered_id", 255),
        Field("registered_date", type="date"),
        Field("years_since_registration", type="int"),
    ),
)
DATE_OF_BIRTH = Table(
    "date_of_birth",
    (Field("dob_id", 255), Field("dob", type="date"), Field("age", type="int")),
)

# Star schema: the user table has a foreign key to each dimension, named the same as that dimension's primary key.
DIMENSIONS = (LOCATION, CONTACT, LOGIN, REGISTER, DATE_OF_BIRTH)
TABLES = (USER, *DIMENSIONS)
TABLES_BY_NAME = {table.name: table for table in TABLES}

# Storage and wire schemas for the 28 fields of a flat profile. Messages encode dates as strings.
RECORD_SCHEMA = {field.name: field.type for table in TABLES for field in table.fields}
MESSAGE_SCHEMA = {
    name: "int" if data_type == "int" else "string"
    for name, data_type in RECORD_SCHEMA.items()
}
PROFILE_FIELDS = tuple(RECORD_SCHEMA)
DATE_FIELDS = tuple(
    name for name, data_type in RECORD_SCHEMA.items() if data_type == "date"
)
SURROGATE_KEYS = ("dob_id", "registered_id", "location_id", "contact_id")
REQUIRED_FIELDS = tuple(name for name in PROFILE_FIELDS if name not in SURROGATE_KEYS)

# The 23 leaf fields read from a nested profile.
NESTED_PROFILE_SCHEMA = {
    "gender": "string",
    "nat": "string",
    "email": "string",
    "phone": "string",
    "cell": "string",
    "location": {
        "street": {"number": "string", "name": "string"},
        "city": "string",
        "state": "string",
        "country": "string",
        "postcode": "string",
        "coordinates": {"latitude": "string", "longitude": "string"},
    },
    "login": dict.fromkeys(
        ("uuid", "username", "password", "salt", "md5", "sha1", "sha256"), "string"
    ),
    "dob": {"date": "string", "age": "int"},
    "registered": {"date": "string"},
}
RESPONSE_BODY_SCHEMA = {"results": [NESTED_PROFILE_SCHEMA]}

RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "run_id": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
REJECT_SCHEMA = {
    **RESPONSE_SCHEMA,
    "user_id": "string",
    "reject_reason": "string",
    "missing_fields": "string",
}
TOPIC_SCHEMA = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "topic": "string",
    "msg_timestamp": "timestamp",
    "timestamp_type": "int",
    "msg_key": "binary",
    "msg_value": "binary",
}
COMMIT_SCHEMA = {
    "commit_id": "bigint",
    "msg_partition": "bigint",
    "next_offset": "bigint",
    "committed_at": "timestamp",
}

DEFAULT_TOPIC = "users_created"

# The unique key of a message, and the sort key that defines arrival order.
MESSAGE_ID_SCHEMA = {"msg_partition": "bigint", "msg_offset": "bigint"}
ARRIVAL_SCHEMA = {"msg_timestamp": "timestamp", **MESSAGE_ID_SCHEMA}
MESSAGE_ID_COLUMNS = tuple(MESSAGE_ID_SCHEMA)
ARRIVAL_COLUMNS = tuple(ARRIVAL_SCHEMA)
