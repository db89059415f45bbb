"""Lossless JSON serialization and canonicalization."""

import decimal
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from haulview.functions.columns import ColumnOrName, as_column
from haulview.functions.shipping import shipped_with_tasks

# By default, Spark drops null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Use scientific notation once the absolute value of a number's exponent reaches this limit.
_MAX_PLAIN_DIGITS = 40

_TOKEN = re.compile(
    r"""(?P<string>"(?:[^"\\]++|\\.)*+")
    | (?P<minus>-?) (?P<whole>0|[1-9][0-9]*) (?:\.(?P<fraction>[0-9]+))?
      (?:[eE](?P<exponent>[+-]?[0-9]+))?
    | true | false | null
    | (?P<sign>[][{}:,])
    | (?P<stray>[^ \t\r\n])""",
    re.VERBOSE,
)

# Valid token sequences for arrays and objects, where "s" is a string and "v" is any other value.
_CONTAINER = re.compile(r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}")

# A serialized string, or a nested list of fragments still to be concatenated.
_Fragment = str | list


def json_text(col: ColumnOrName) -> Column:
    """Serialize a struct or array as compact JSON, preserving null fields and microseconds."""
    return F.to_json(col, LOSSLESS_JSON_OPTIONS)


def parse_json_text(col: ColumnOrName, schema: DataType) -> Column:
    """Parse the output of ``json_text``. Input that does not match the schema fails the job."""
    return F.from_json(col, schema, {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"})


def may_be_json_object(col: ColumnOrName) -> Column:
    """Check for a leading brace: a cheap prefilter for parsing that every JSON object passes."""
    return as_column(col).rlike(r"\A[ \t\r\n]*\{")


def normalize_json(col: ColumnOrName) -> Column:
    """Canonicalize a JSON string, returning null unless it is exactly one valid JSON value.

    Keys are sorted, duplicate keys keep their last value, and numbers are normalized by value.
    Spark's ``parse_json`` cannot do this: it accepts trailing text, rejects duplicate keys and
    serializes ``1`` and ``1e0`` differently. There is no limit on nesting depth or number size.
    """
    return F.arrow_udf(_normalize_batch, StringType())(col)


@shipped_with_tasks
def _normalize_batch(batch: pa.Array) -> pa.Array:
    texts = batch.to_pylist()
    canonical_by_text = {text: canonical_json(text) for text in set(texts) - {None}}
    return pa.array(map(canonical_by_text.get, texts), pa.string())


def canonical_json(text: str) -> str | None:
    """Canonicalize a single JSON string, as described in ``normalize_json``."""
    try:
        stack = [_parse(text)]
    except json.JSONDecodeError:
        return None
    parts = []
    while stack:
        if isinstance(fragment := stack.pop(), str):
            parts.append(fragment)
        else:
            stack.extend(reversed(fragment))
    # Lone surrogates cannot be encoded as UTF-8, so they stay escaped.
    return "".join(parts).encode("utf-8", "backslashreplace").decode("utf-8")


def _parse(text: str) -> _Fragment:
    """Parse one JSON value into fragments, using a stack of open containers to avoid recursion."""
    stack: list[list[tuple[str, _Fragment]]] = [[]]
    for token in _TOKEN.finditer(text):
        if token["sign"] in ("[", "{"):
            stack.append([])
        stack[-1].append(_normalize_token(token))
        if token["sign"] in ("]", "}"):
            kinds, fragments = zip(*stack.pop(), strict=True)
            if not _CONTAINER.fullmatch("".join(kinds)):
                raise json.JSONDecodeError(
                    "malformed array or object", text, token.start()
                )
            stack[-1].append(
                ("v", _sort_members(fragments) if kinds[0] == "{" else [*fragments])
            )
    match stack:
        case [[("s" | "v", value)]]:
            return value
    raise json.JSONDecodeError("expected exactly one value", text, len(text))


def _normalize_token(token: re.Match) -> tuple[str, str]:
    """Return a token's kind and canonical form."""
    if token["stray"]:
        raise json.JSONDecodeError("unexpected character", token.string, token.start())
    if token["string"]:
        return "s", json.dumps(json.loads(token[0]), ensure_ascii=False)
    if token["whole"]:
        return "v", _normalize_number(
            *token.group("minus", "whole", "fraction", "exponent")
        )
    return token["sign"] or "v", token[0]


def _sort_members(fragments: tuple[_Fragment, ...]) -> _Fragment:
    members = dict(zip(fragments[1:-1:4], fragments[3::4], strict=True))
    sorted_parts = [
        part for key in sorted(members) for part in (",", key, ":", members[key])
    ]
    return ["{", *sorted_parts[1:], "}"]


def _normalize_number(
    sign: str, integer: str, fraction: str | None, exponent: str | None
) -> str:
    digits = (integer + (fraction or "")).lstrip("0")
    if not digits:
        return "0"
    # Unlike int(), Decimal can parse an exponent with any number of digits.
    context = decimal.Context(prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX)
    power = context.add(
        decimal.Decimal(exponent or 0), len(digits) - len(fraction or "") - 1
    )
    scientific = (
        sign + f"{digits[0]}.{digits[1:]}".rstrip("0").rstrip(".") + f"e{power:+f}"
    )
    return (
        f"{decimal.Decimal(scientific):f}"
        if -_MAX_PLAIN_DIGITS < power < _MAX_PLAIN_DIGITS
        else scientific
    )
