"""Strict, lossless JSON parsing on the JVM.

Spark's JSON reader is unsuitable for extracting payload fields directly. It ignores trailing text,
coerces between strings and numbers, parses long numbers via doubles, and fails on long field names
and duplicate keys. Every object is therefore first rewritten as an array of its members:

    {"price": 1e2}  becomes  [{"": 0}, {"name": "price", "quoted": "", "bare": "1e2", "in": 1e2}]

Keys and the literal text of values become strings, and the original values are only validated.
Bracket pairing is preserved, so the result is valid JSON if and only if the payload is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    from_json,
    get,
    left,
    lit,
    regexp_replace,
    reverse,
    when,
)

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
    "columnNameOfCorruptRecord": "fault",
}

WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_CONTENT_PATTERN}"'
# Each match starts where the last one ended and skips whole strings, so none lies inside a string.
_REWRITES = (
    (rf'(?s)\G((?:[^"{{]++|{_STRING_PATTERN})*+)\{{', "$1[{"),
    (rf'(?s)\G((?:[^"}}]++|{_STRING_PATTERN})*+)\}}', "$1}]"),
    (
        rf'(?s)\G((?:[^"]++|{_STRING_PATTERN}(?!{WHITESPACE_PATTERN}:))*+)({_STRING_PATTERN}){WHITESPACE_PATTERN}:'
        rf'(?={WHITESPACE_PATTERN}(?:"({_STRING_CONTENT_PATTERN})"|\[(\{{)|(\[|[\w.+-]*+)))',
        '$1"":0},{"name":$2,"quoted":"$3","bare":"$4$5","in$4":',
    ),
)
_MEMBER_FIELDS = "name: string, quoted: string, bare: string"
_NESTED_PREFIX = "in{"
# Maps the first character of a member's `bare` text to its JSON type. Anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    "": "string",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def with_json_members(df: DataFrame, text: Column, nested: bool = False) -> DataFrame:
    """Parse `text` into an ordered `members` array column; null unless it is a single JSON object.

    The first entry is an unnamed placeholder. Set `nested` to parse one more level, accessible
    through `get_nested_members`.
    """
    for pattern, replacement in _REWRITES:
        text = regexp_replace(text, pattern, replacement)
    # Payload keys are now values, so `whole` can only be true if the text was parsed to the end.
    wrapped = concat(lit('{"members":'), text, lit(',"whole":true}'))
    fields = (
        f"{_MEMBER_FIELDS}, `{_NESTED_PREFIX}`: array<struct<{_MEMBER_FIELDS}>>"
        if nested
        else _MEMBER_FIELDS
    )
    schema = f"members array<struct<{fields}>>, whole boolean, fault string"
    parsed = col("members")
    is_object = (
        parsed["whole"]
        & parsed["fault"].isNull()
        & get(parsed["members"], 0).isNotNull()
    )
    parsed_df = df.withColumn(
        "members", from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn("members", when(is_object, parsed["members"]))


def member(members: Column, name: Column | str) -> Column:
    """Return the last member with the given name, or null if there is none."""
    position_from_end = array_position(reverse(members["name"]), name).cast("int")
    return get(members, array_size(members) - position_from_end)


def get_nested_members(json_member: Column) -> Column:
    """Return the members of a nested object, or null if the member's value is not an object."""
    return json_member[_NESTED_PREFIX]


def get_json_type(json_member: Column) -> Column:
    """Return `string`, `number`, `boolean`, `null`, `object` or `array`; null for a missing member."""
    first_char = left(json_member["bare"], lit(1))
    json_type = when(json_member.isNull(), None)
    for char, type_name in _TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(first_char == char, type_name)
    return json_type.otherwise("number")


def get_json_text(json_member: Column) -> Column:
    """Return a string's content or the literal text of a number or boolean; otherwise null."""
    literal = json_member["bare"]
    return when(literal == "", json_member["quoted"]).when(
        ~literal.isin("null", "{", "["), literal
    )
