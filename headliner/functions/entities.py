"""Entity extraction from JSON text and from typed entity records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headliner.functions.arrays import empty_strings

# Only the field the extraction needs; other keys of each record are ignored.
_TITLE_ENTITY_SCHEMA = T.StructType([T.StructField("SurfaceForms", T.ArrayType(T.StringType()))])


def surface_forms(json_text: Column) -> Column:
    """First surface form of every entity of a JSON list, in list order.

    Elements without SurfaceForms, or with an empty list, are skipped.  Null,
    malformed JSON and JSON that is not a list give [].  Spark would wrap a
    bare object into a one-element list, so a leading '[' is required, and it
    would ignore what follows the list, so the text is parsed within a list.
    """
    is_list = F.regexp_like(json_text, F.lit(r"^\s*\["))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    whole = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), "array<string>", options)
    elements = F.from_json(F.when(F.size(whole) == 1, F.get(whole, 0)), "array<string>", options)
    parsed = F.transform(elements, lambda e: F.from_json(e, _TITLE_ENTITY_SCHEMA, options))
    names = F.transform(F.filter(parsed, lambda e: F.coalesce(F.size(e["SurfaceForms"]), F.lit(0)) > 0),
                        lambda e: F.get(e["SurfaceForms"], 0))
    return F.when(F.coalesce(is_list, F.lit(False)), F.coalesce(names, empty_strings())).otherwise(empty_strings())


def entity_ids(entities: Column) -> Column:
    """entity_id of each typed record in order, null ids left out; null list gives []."""
    ids = F.filter(F.transform(entities, lambda e: e["entity_id"]), lambda x: x.isNotNull())
    return F.coalesce(ids, empty_strings())
