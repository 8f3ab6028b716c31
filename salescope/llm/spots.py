"""Document fingerprints by SpotSigs: what follows common words.

Each occurrence of a common word (an anchor) is joined with the next content words behind it. Such
chains run through prose but are rare in menus and boilerplate, and an edit touches only the chains
around it. The set of a text's chains is its fingerprint. Sets fall into length classes: two sets
can only be alike if their lengths are, so pairs in distant classes are settled without looking inside.
"""

from __future__ import annotations

import base64
import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.ordered import SLICE_BYTES, id_slices, original_ids, sorted_rows
from salescope.llm.words import ALPHANUMERIC_LOWER, hashed_words, join_hashes

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "the a an and or of to in is was are that this it for on with as be by at from he she they there have not but "
    "der die das und ist ein eine zu den dem von mit sich des auf nicht als auch es er sie "
    "le la les un une et est de du dans que qui pour pas sur au aux avec il elle en "
    "el los las una y es del que por con para se su al como no lo"
).split()
CHAIN = 2
#: Likeness below which two fingerprints count as having nothing in common.
LEAST = 0.02
_ANCHOR_HASHES = np.unique(hashed_words(pa.array([" ".join(ANCHORS)]), ALPHANUMERIC_LOWER)[0])


def spot_signatures(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct chains as sorted 32-bit hashes.

    In a text without any whole chain every word counts as an anchor, cut off at its end.
    """
    words, bounds = hashed_words(texts, ALPHANUMERIC_LOWER)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    common = np.isin(words, _ANCHOR_HASHES)
    content, anchors = np.flatnonzero(~common), np.flatnonzero(common)
    follow = np.searchsorted(content, anchors)
    whole = follow + CHAIN <= len(content)
    anchors, follow = anchors[whole], follow[whole]
    same = owner[content[follow + CHAIN - 1]] == owner[anchors] if len(anchors) else np.zeros(0, bool)
    anchors, follow = anchors[same], follow[same]
    chains = words[anchors]
    for step in range(CHAIN):
        chains = join_hashes(chains, words[content[follow + step]])
    cuts = np.searchsorted(owner[anchors], np.arange(1, len(texts)))
    found = [np.unique(own >> np.uint64(32)).astype("<u4") for own in np.split(chains, cuts)] if len(texts) else []
    for i in np.flatnonzero([not len(own) for own in found]):
        own = words[bounds[i] : bounds[i + 1]]
        padded = np.concatenate([own, np.zeros(CHAIN, np.uint64)])
        chains = own
        for step in range(1, CHAIN + 1):
            chains = join_hashes(chains, padded[step : step + len(own)])
        found[i] = np.unique(chains >> np.uint64(32)).astype("<u4")
    return found


def length_class(n: int, ratio: float = 0.8) -> int:
    """Sets of a likeness of ``ratio`` or more lie in the same class or in neighbouring ones."""
    return int(math.log(max(n, 1)) / -math.log(ratio))


def pruned_jaccard(a: np.ndarray, b: np.ndarray, least: float = LEAST) -> float:
    """The Jaccard similarity of two sorted sets; 0 if it is under ``least``. Two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if (abs(length_class(len(a)) - length_class(len(b))) - 1) * -math.log(0.8) > -math.log(least):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    likeness = shared / (len(a) + len(b) - shared)
    return likeness if likeness >= least else 0.0


def fingerprint_with_edits(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Each document's fingerprint, beside that of an edited copy and its likeness to it and to the next document.

    The edited copy ends in the start of the next document by ``doc_id`` (after the last: the first)
    instead of its own last quarter. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` (base64 of sorted 32-bit hashes), ``near_edited``, ``near_next`` and
    ``length_class``. Null texts count as empty, with an empty fingerprint. Rows that repeat an id stand in the order of their texts.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = sorted_rows(table)
        n, texts = table.num_rows - sum(table["extra"].to_pylist()), [text or "" for text in table["text"].to_pylist()]
        edited = [text[: len(text) - len(text) // 4] + after[: len(text) // 4] for text, after in zip(texts[:n], texts[1:])]
        sets, edited_sets = spot_signatures(pa.array(texts, pa.string())), spot_signatures(pa.array(edited, pa.string()))
        line = lambda own: base64.b64encode(own.tobytes()).decode()
        return pa.table({
            "doc_id": original_ids(table["doc_id"].slice(0, n)),
            "n_chars": pa.array([len(text) for text in texts[:n]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
            "fingerprint": pa.array([line(own) for own in sets[:n]], pa.string()),
            "edited_fingerprint": pa.array([line(own) for own in edited_sets], pa.string()),
            "near_edited": pa.array([pruned_jaccard(a, b) for a, b in zip(sets, edited_sets)], pa.float64()),
            "near_next": pa.array([pruned_jaccard(a, b) for a, b in zip(sets[:n], sets[1:])], pa.float64()),
            "length_class": pa.array([length_class(len(own)) for own in sets[:n]], pa.int64()),
        })

    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, length_class bigint"
    return id_slices(docs, True, slice_bytes).groupBy("slice").applyInArrow(compare, schema)
