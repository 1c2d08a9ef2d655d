"""Plain-Python statement of the reply rules, used to check the Spark validator row by row."""

from __future__ import annotations

import json


def _strip(s: str) -> str:
    return s.strip()


def judge(reply_text: str, requested: list[str], max_words: int = 5) -> tuple[str, str | None]:
    """(error_code, stripped description when ok) for one reply."""
    if reply_text is None or not reply_text.strip():
        return "empty_response", None
    try:
        root = json.loads(reply_text, object_pairs_hook=_no_repeats)
    except _Repeated:
        return "invalid_json", None
    except ValueError:
        return "invalid_json", None
    if not isinstance(root, dict):
        return "root_not_object", None
    desc = root.get("column_description")
    if not isinstance(desc, str) or not desc.strip():
        return "missing_description", None
    maps = root.get("mappings")
    if not isinstance(maps, list) or not maps:
        return "missing_mappings", None
    seen: set[str] = set()
    for m in maps:
        if not isinstance(m, dict) or set(m) != {"raw_value", "labels"}:
            return "invalid_mapping", None
        value, labels = m["raw_value"], m["labels"]
        if not isinstance(value, str) or not value.strip():
            return "invalid_mapping", None
        if not isinstance(labels, list) or not labels or not all(isinstance(x, str) for x in labels):
            return "invalid_mapping", None
        if any(len(x.split()) > max_words for x in labels):
            return "label_too_long", None
        if value.strip() in seen:
            return "duplicate_value", None
        seen.add(value.strip())
    if any(v not in seen for v in requested):
        return "missing_values", None
    return "ok", desc.strip()


class _Repeated(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated("repeated key")
    return dict(pairs)
