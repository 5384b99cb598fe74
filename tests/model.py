"""A plain-Python model of keying and the field-by-field upsert, applied one
document at a time. Tests compare the Spark jobs with it on small tables."""

from __future__ import annotations

import json


class _Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("repeated field name")
    return dict(pairs)


def parse_object(body: str):
    """The parsed body when it is a valid JSON object, else None."""
    try:
        value = json.loads(body, object_pairs_hook=_no_duplicates,
                           parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reason(body: str):
    try:
        value = json.loads(body, object_pairs_hook=_no_duplicates,
                           parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "invalid_json"
    return None if isinstance(value, dict) else "not_object"


def upsert(store: dict, docs):
    """Applies (order, key, doc) in that order; returns (store, counters)."""
    store = {k: dict(v) for k, v in store.items()}
    read = inserted = modified = 0
    for _, key, doc in sorted(docs, key=lambda t: t[0]):
        fields = dict(doc)
        fields["_id"] = key
        read += 1
        if key not in store:
            inserted += 1
            store[key] = fields
            continue
        current = store[key]
        if any(k not in current or current[k] != v or type(current[k]) is bool != (type(v) is bool)
               for k, v in fields.items()):
            modified += 1
        current.update(fields)
    return store, {"read": read, "inserted": inserted, "matched": read - inserted,
                   "modified": modified, "total": len(store)}
