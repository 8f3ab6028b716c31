"""Cross-tokenizer alignment against a walk over each document's tokens."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salescope.llm import alignment
from salescope.llm.alignment import align_tokenizers, group_tokens
from salescope.llm.wordids import byte_level, piece_level, tokenizer_file
from tests.llm.conftest import table

NOTHING = (0, 0, 0, 0, 0, 0, "")


def walked_groups(text):
    """Groups of ids of both tokenizers, cut wherever tokens of both end; None where there are no tokens."""
    tokenizer, model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    tokenizer.encode_special_tokens = True
    sides = [(tokenizer.encode(f" {text}", add_special_tokens=False).ids, byte_level(tokenizer_file("byte_bpe_50k.json")).pieces), (model.encode(text), piece_level(tokenizer_file("piece_bpe_32k.model")).pieces)]
    if any(b"".join(pieces[i] for i in ids) != f" {text}".encode() for ids, pieces in sides):
        return None
    ends = [{int(end): n + 1 for n, end in enumerate(np.cumsum([len(pieces[i]) for i in ids]))} for ids, pieces in sides]
    groups, at = [], (0, 0)
    for end in sorted(ends[0].keys() & ends[1].keys()):
        to = (ends[0][end], ends[1][end])
        groups.append((sides[0][0][at[0] : to[0]], sides[1][0][at[1] : to[1]]))
        at = to
    return groups


def expected(texts):
    groups = [walked_groups(text) if text else None for text in texts]
    links = [Counter((a, b) for own, other in found or [] for a in own for b in other) for found in groups]
    corpus, highest = Counter(pair for found in links for pair in found), defaultdict(int)
    for (a, _), n in corpus.items():
        highest[a] = max(highest[a], n)
    for found, linked in zip(groups, links):
        if found is None:
            yield NOTHING
            continue
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        usual = sum(n for pair, n in linked.items() if corpus[pair] == highest[pair[0]])
        counts = (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(linked.values()), usual, sum(n * corpus[pair] for pair, n in linked.items()))
        yield (*counts, hashlib.sha256(written.encode()).hexdigest())


def test_matches_a_walk_over_tokens(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(alignment, "_CHUNK_BYTES", 500)  # many chunks, whose counts have to be summed
    # The sign ▁ stands for a blank in the second vocabulary, so such a text isn't given back.
    texts = [text and text[:5000] for text in odd_texts] + ["a▁b", "Über-\n\nStraße  🙂 ", "aaaaaaaaaaaaaaaaaaaaaaa" * 9, "<s> <|endoftext|>"]
    rows = sorted(align_tokenizers(table(spark, texts).repartition(3)).collect())
    assert [tuple(row)[1:] for row in rows] == list(expected(texts))


def test_no_documents(spark):
    assert align_tokenizers(table(spark, ["a"]).where("doc_id < 0")).collect() == []


def test_pointers_reach_the_last_token_of_a_group():
    first, second = group_tokens(np.array([2, 4, 6, 8, 9, 12]), np.array([3, 5, 7, 9, 10, 12]))
    assert first.tolist() == [0, 0, 0, 0, 0, 1] and second.tolist() == [0, 0, 0, 0, 1, 1]
