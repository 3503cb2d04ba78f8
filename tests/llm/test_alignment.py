"""Aligned tokens against the two libraries on whole texts, compared token by token in plain Python."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sluice.llm import alignment

ODD = [" ", " ", "\n", "a", "the", "é", "日本", "🙂", "́", "　", "\xa0", "\t", "'s", "\x00", "<|endoftext|>", "<s>", "<0x41>", "१", "‍", " ", "\x1c", "12", "!", "\r\n"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(text, a, b):
    """Groups and links of a text from the libraries' tokens for all of it."""
    whole = (" " + (text or "")).encode()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    letters = {c: i for i, c in zip(range(256), _letters())}
    cut = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]]
    other = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids[1] for p in [b.id_to_piece(i)]]
    if not text or b"".join(cut) != whole or b"".join(other) != whole:
        return "", Counter()
    owner = [[i for i, t in enumerate(side) for _ in t] for side in (cut, other)]
    links = {(x, y) for x, y in zip(*owner)}
    groups, now = [], ([], [])
    for i in range(len(whole)):
        for side in (0, 1):
            if i == 0 or owner[side][i] != owner[side][i - 1]:
                now[side].append(str(ids[side][owner[side][i]]))
        if i + 1 == len(whole) or all(o[i] != o[i + 1] for o in owner):
            groups.append("|".join(map(",".join, now)))
            now = ([], [])
    return ";".join(groups), Counter((ids[0][x], ids[1][y]) for x, y in links)


def _letters():
    """The letter that a byte-level vocabulary writes for each byte."""
    spare = iter(range(256, 512))
    return [chr(i) if 33 <= i < 127 or 161 <= i < 173 or i > 173 else chr(next(spare)) for i in range(256)]


def test_tokens_align_as_in_whole_texts(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 200)
    rng = random.Random(8)
    texts = ["".join(rng.choices(ODD, k=rng.randrange(1, 25))) for _ in range(400)]
    texts += [None, "", " ", "\n", " a", "a ", "a▁b", "x" * 5000, "ab cd " * 3000, "\n\n a\n b", "a \nb"]
    rows = [*enumerate(texts), (3, texts[3]), (None, "null id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS id", "1 AS n_a", "1 AS groups")
    got = alignment.link_counts(alignment.token_groups(docs, *files), alignment.vocabulary_size(files[1])).collect()
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    found = [plain(t, a, b) if t else ("", Counter()) for _, t in rows]
    held = Counter(pair for _, links in found for pair in links)
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    want = []
    for (i, _), (groups, links) in zip(rows, found):
        sides = [[t for g in groups.split(";") for t in g.split("|")[k].split(",")] if groups else [] for k in (0, 1)]
        is_best = sum(n for (x, y), n in links.items() if held[x, y] == best[x])
        count_sum = sum(n * held[pair] for pair, n in links.items())
        want.append((i, len(sides[0]), len(sides[1]), len(groups.split(";")) if groups else 0, sum(links.values()), groups, is_best, count_sum))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)


def test_no_rows(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_counts(alignment.token_groups(docs, *files), 32000).count() == 0
