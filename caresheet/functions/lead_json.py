"""Lead records inside landed lead-API bodies, read exactly.

Spark's own JSON functions accept a body with more text behind it, rewrite numbers
(``1.50`` becomes ``1.5``) and can't tell a text that holds JSON from an object.
These records feed a sheet in which such differences show, so bodies are parsed by
a strict reader, a batch at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class _Number(str):
    """A number, as its text in the document."""


class _Object(dict):
    """An object; of a repeated key the last value counts, at the key's first place."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_Object, parse_float=_Number, parse_int=_Number,
                            parse_constant=_no_constant)


def _compact(value) -> str:
    """JSON text without spaces; numbers as they were written."""
    if isinstance(value, _Number):
        return value
    if isinstance(value, _Object):
        return "{" + ",".join(f"{_compact(key)}:{_compact(item)}" for key, item in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _cell(value) -> str | None:
    """A field's value: text as it is, everything else but null as compact JSON."""
    return value if value is None or isinstance(value, str) else _compact(value)


def _storable(text: str | None) -> str | None:
    """Text with halves of character pairs, which escapes can produce, replaced: they can't be stored."""
    return text.encode("utf-8", "replace").decode("utf-8") if text and not text.isascii() else text


def lead_list(body: str | None) -> dict | None:
    """The ``lead_data`` list of a body, each element's fields in their order; None if the body is not JSON."""
    try:
        document = _DECODER.decode(body) if body is not None else None
        if body is None:
            return None
        leads = document.get("lead_data") if isinstance(document, _Object) else None
        if not isinstance(leads, list):
            return {"leads": None}
        return {"leads": [
            [(_storable(key), _storable(_cell(value))) for key, value in lead.items()] if isinstance(lead, _Object) else []
            for lead in leads]}
    except (ValueError, RecursionError):
        return None


_LEADS = pa.struct([("leads", pa.list_(pa.map_(pa.string(), pa.string())))])

#: Bodies parsed at a time. Their fields are handed on before the next ones are parsed, so memory does not follow the batch size.
BODIES_AT_ONCE = 64


def parsed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse batches of bodies, in order, into arrays of at most ``BODIES_AT_ONCE``."""
    for bodies in batches:
        for first in range(0, len(bodies), BODIES_AT_ONCE):
            yield pa.array([lead_list(text.as_py()) for text in bodies[first:first + BODIES_AT_ONCE]], _LEADS)


def parsed_leads(body: Column | str) -> Column:
    """Struct with ``leads``: an array of field maps, NULL without a ``lead_data`` list. NULL for an invalid body."""
    # Spark repeats a deterministic function in every filter on its result, which would parse each body twice.
    return F.arrow_udf(parsed_batches, "leads array<map<string,string>>").asNondeterministic()(body)
