"""A strict reference JSON parser built on Python's json module, and generators for random test documents."""

import json
import random

# Synthetic test data: valid JSON values that parsers often handle differently.
STRINGS = [
    '""',
    '" "',
    '"a"',
    '"1.50"',
    '"é😀"',
    r'"\u00e9\ud83d\ude00"',
    r'"q\"\\\n"',
    r'"{\"city\": 1.50, "',
    '"x:"',
]
INTEGERS = [
    "0",
    "7",
    "-1",
    "2147483647",
    "-2147483648",
    "2147483648",
    "-9223372036854775808",
    "1" + "0" * 45,
]
DECIMALS = [
    "1.0",
    "1.50",
    "0.0004",
    "-12.3400",
    "1e3",
    "1E+2",
    "2.5e-7",
    "12345678.90",
    "1e999",
]
OTHER_VALUES = [
    "null",
    "true",
    "false",
    "[]",
    "{}",
    '[1,"a"]',
    '{"k":{"j":[null]}}',
    "[0.0004, 1e2]",
    '{"city":1.50}',
]


class JsonNumber(str):
    """A JSON number that preserves its original text representation."""

    @property
    def is_integer(self) -> bool:
        return self.removeprefix("-").isdigit()


def _reject_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_json_object(document: bytes | str | None) -> dict | None:
    """Parse the document, returning None unless it is exactly one well-formed UTF-8 JSON object."""
    try:
        text = document.decode() if isinstance(document, bytes) else document
        value = json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _serialize_json(value: object) -> str:
    if isinstance(value, JsonNumber):
        return str(value)
    if isinstance(value, list):
        return f"[{','.join(map(_serialize_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(name)}:{_serialize_json(member)}"
                for name, member in value.items()
            )
            + "}"
        )
    return json.dumps(value)


def as_text(value: object) -> str | None:
    if value is None:
        return None
    return str(value) if isinstance(value, str) else _serialize_json(value)


def as_int(value: object) -> int | None:
    is_int32 = (
        isinstance(value, JsonNumber)
        and value.is_integer
        and -(2**31) <= int(value) < 2**31
    )
    return int(value) if is_int32 else None


def get_json_type_name(value: object) -> str:
    if isinstance(value, JsonNumber):
        return "integer" if value.is_integer else "decimal"
    return {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }[type(value)]


def random_json_value(rng: random.Random) -> str:
    return rng.choice(rng.choice([STRINGS, STRINGS, INTEGERS, DECIMALS, OTHER_VALUES]))


def render_json_object(rng: random.Random, members: list[tuple[str, str]]) -> str:
    """Render (name, serialized value) pairs as a JSON object with random whitespace."""

    def random_whitespace() -> str:
        return rng.choice(["", "", " ", "\n\t "])

    return (
        "{"
        + ",".join(
            f'{random_whitespace()}"{name}"{random_whitespace()}:{random_whitespace()}{value}{random_whitespace()}'
            for name, value in members
        )
        + "}"
    )


def maybe_corrupt_json(rng: random.Random, text: str) -> str:
    """Corrupt the JSON text with 20% probability; otherwise return it unchanged or padded with whitespace."""
    corrupt_variants = [
        text[: rng.randrange(len(text))],
        text + rng.choice([" x", "}", ",", "{}", "]}"]),
        f"[{text}]",
    ]
    nonstandard_variants = [
        text.replace('"', "'"),
        text[:-1] + ",}",
        text.replace("null", "NaN"),
        f"/**/{text}",
    ]
    return (
        rng.choice(corrupt_variants + nonstandard_variants)
        if rng.random() < 0.2
        else rng.choice([text, f" {text}\n"])
    )
