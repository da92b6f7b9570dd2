"""Words that a tokenizer encodes on their own: stretches of white space with the text after them.

A byte-level tokenizer always begins a new stretch where white space begins, so the
ids of a text are those of its words in a row, and each different word needs
encoding only once. Runs inside Python workers.
"""

from __future__ import annotations

import json
import re

from daybook.shipping import ship_by_value

ship_by_value(__name__)

#: Characters with Unicode's White_Space property, as written inside a regular expression's brackets.
WHITE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def word_pattern(inner: str = "") -> re.Pattern[str]:
    """Matches the words of a text one after the other. No word begins with one of the ``inner`` white spaces."""
    more = f"(?:[{inner}][{WHITE}]*[^{WHITE}]*)*" if inner else ""
    return re.compile(f"[{WHITE}]*[^{WHITE}]+{more}|[{WHITE}]+")


def encodes_words_alone(definition: str) -> bool:
    """Whether a tokenizer, given as the JSON text of its file, is known to encode each word on its own."""
    rules = json.loads(definition)
    splits = rules["pre_tokenizer"] or {}
    plain = all(not (x["single_word"] or x["lstrip"] or x["rstrip"] or re.search(f"[{WHITE}]", x["content"]))
                for x in rules["added_tokens"])
    return (plain and not rules["normalizer"] and splits.get("type") == "ByteLevel" and splits["use_regex"]
            and not splits["add_prefix_space"])
