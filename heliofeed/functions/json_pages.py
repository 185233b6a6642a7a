"""Strict parsing of response bodies, which are expected to be JSON arrays, with ``from_json``.

``from_json`` is more permissive than the feed's format: it ignores text after the first value,
returns partial results and parses the string ``"NaN"`` as a number. Two techniques make it strict.

* The body is wrapped in an envelope object. The envelope's last key is parsed only if the body is
  one complete value, and its corrupt-record column exposes errors that would otherwise be ignored.
* To inspect individual elements, every string in the body is first prefixed with an underscore
  marker. Spark returns elements and values as plain text, so the marker distinguishes the
  string ``"17"`` from the number ``17``, and the string ``"{}"`` from an object.

All functions take and return SQL expression strings.
"""

MARKER = "_"

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'


def parse_page_sql(body: str, element_type: str, allow_nan: bool) -> str:
    """Parse a body into an envelope struct, to be unwrapped with :func:`elements_sql`."""
    return f"""from_json(
        concat('{{"pages":[', {body}, '],"closed":true}}'),
        'pages array<array<{element_type}>>, closed boolean, broken string',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', '{str(allow_nan).lower()}',
            'columnNameOfCorruptRecord', 'broken'))"""


def parse_marked_page_sql(body: str) -> str:
    """Parse a body with elements of any type into an envelope that holds them as marked text."""
    marked_body = (
        f"""regexp_replace({body}, r'"({_STRING_CONTENT_PATTERN})"', '"{MARKER}$1"')"""
    )
    return parse_page_sql(marked_body, "string", allow_nan=True)


def elements_sql(page: str) -> str:
    """Extract an envelope's elements, or null unless the body was a single well-formed array."""
    is_well_formed = (
        f"{page}.closed AND {page}.broken IS NULL AND size({page}.pages) = 1"
    )
    return f"IF({is_well_formed}, get({page}.pages, 0), NULL)"


def strip_markers_sql(marked_json: str) -> str:
    """Strip the markers from JSON and unquote the NaN and Infinity literals that Spark quoted."""
    token_pattern = f'("){MARKER}({_STRING_CONTENT_PATTERN}")|"(NaN|-?Infinity)"'
    return f"regexp_replace({marked_json}, r'{token_pattern}', '$1$2$3')"


def text_value_sql(value: str) -> str:
    """Convert a marked value to text: the content of a string, or the JSON of any other type."""
    return f"IF(startswith({value}, '{MARKER}'), substring({value}, 2), {strip_markers_sql(value)})"


def element_json_sql(element: str) -> str:
    """Convert a marked element back to JSON text."""
    quoted = (
        rf"regexp_extract(to_json(array(substring({element}, 2))), r'(?s)\[(.*)\]', 1)"
    )
    return f"""CASE
        WHEN {element} IS NULL THEN 'null'
        WHEN startswith({element}, '{MARKER}') THEN {quoted}
        ELSE {strip_markers_sql(element)} END"""
