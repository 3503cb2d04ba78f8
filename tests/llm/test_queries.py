"""Queries over whole tables and the stages of the corpus pipeline, against plain Python versions."""

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from sluice.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_sha256 string, size int, doc string"
WORDS = {
    "en": "the river carries cold water past seven old mills and one new bridge near our quiet town".split(),
    "de": "der Fluss trägt kaltes Wasser an sieben alten Mühlen vorbei und unter einer neuen Brücke hindurch".split(),
}
PER_DOCUMENT = [
    queries.mixed_sources, queries.exact_duplicates, queries.tokenized_documents, queries.toxic_documents, queries.near_duplicates, queries.document_languages,
    queries.without_repeats, queries.document_fingerprints, queries.deduplicated_lines, queries.like_documents, queries.aligned_tokens,
]


def made_up_documents():
    """Made-up rows: two languages, copies, near copies, a shared passage, a very long text, nulls and a repeated row."""
    rng = random.Random(3)
    write = lambda lang, n: " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "n"]) for _ in range(n))
    texts = [(write(lang, rng.randrange(30, 90)), lang) for _ in range(20) for lang in WORDS]
    passage = write("en", 120)
    texts += [(f"{write('en', 20)}\n{passage}\n{write('en', 20)}", "en") for _ in range(3)]
    texts += [(texts[0][0], "en"), (f" {texts[0][0]}\t", "en"), (texts[2][0] + " again", "en"), (write("de", 20_000), "de")]
    texts += [(None, None), ("", "en"), (" \n", None), ("12 !", "de"), ("Brücke", "de")]
    rows = [(7 * i, t, lang, (None, "web", "books", "web")[i % 4], None if t is None else len(t), "x", i, None) for i, (t, lang) in enumerate(texts)]
    return [*rows, rows[5], (None, "a row without an id", "en", "web", None, None, None, "y")]


def write_tables(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], r[0] % 2, int(r[0] % 5 == 0)) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def folder(spark, rows):
    return write_tables(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return write_tables(spark, [])


def smallest_linked(ids, links):
    """Per id the smallest id that it reaches."""
    of = {i: i for i in ids}

    def root(i):
        while of[i] != i:
            i = of[i]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        of[high] = low
    return {i: root(i) for i in ids}


def by_id(df):
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def lower_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda q: q.__name__)
def test_every_row_is_returned_and_empty_tables_give_none(spark, folder, empty, rows, query):
    got = query(spark, folder).select("doc_id").collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert query(spark, empty).count() == 0


def test_exact_duplicates(spark, folder, rows):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = defaultdict(list)
    for r in rows:
        groups[plain(r[1])].append(r)
    for i, got in by_id(queries.exact_duplicates(spark, folder)).items():
        text = plain(next(r[1] for r in rows if r[0] == i))
        keep = min((-len(r[1] or ""), r[0]) for r in groups[text] if r[0] is not None)[1]
        assert (got.keep_id, got.group_size, got.text_sha256) == (keep, len(groups[text]), hashlib.sha256(text.encode()).hexdigest())


def test_tokens(spark, folder, rows):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    encoder.no_truncation()
    encoder.no_padding()
    got = by_id(queries.tokenized_documents(spark, folder))
    for i, text, *_ in rows[:-1]:
        ids = encoder.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(t.to_bytes(4, "little") for t in ids)
        decoded = encoder.decode(ids, skip_special_tokens=False).encode()
        assert tuple(got[i])[1:4] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest())


def test_near_duplicates_by_fingerprint(spark, folder, rows):
    def fingerprint(text):
        words = lower_words(text)
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows if r[0] is not None}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = smallest_linked(prints, links)
    got = by_id(queries.near_duplicates(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_shingle_groups(spark, folder, rows):
    sets = {r[0]: (lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())(lower_words(r[1])) for r in rows if r[0] is not None}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = smallest_linked(sets, links)
    got = by_id(queries.like_documents(spark, folder))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), groups[i]) for i, s in sets.items()}


def test_repeated_passages(spark, folder, rows):
    size = queries.REPEAT_BYTES
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i : i + size] for _, t in texts for i in range(len(t) - size + 1))
    got = by_id(queries.without_repeats(spark, folder))
    for i, t in texts[:-1]:
        gone = bytearray(len(t))
        for at in range(len(t) - size + 1):
            if seen[t[at : at + size]] > 1:
                gone[at : at + size] = b"\1" * size
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        assert tuple(got[i])[1:5] == (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_languages_mixing_and_fingerprints(spark, folder, rows):
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    for i, r in by_id(queries.document_languages(spark, folder)).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[i] or "")) and r.lang_pred in ("und", *WORDS) and 0 <= r.score <= 1
    sizes, taken, sources = Counter(), Counter(), {r[0]: r[3] for r in rows}
    for r in queries.mixed_sources(spark, folder).filter("doc_id IS NOT NULL").collect():
        assert r["size"] == len(lower_words(texts[r.doc_id])) and r.taken <= 3 * r["size"]
        sizes[sources[r.doc_id]] += r["size"]
        taken[sources[r.doc_id]] += r.taken
    assert all(taken[s] <= 3.01 * n for s, n in sizes.items())
    prints = by_id(queries.document_fingerprints(spark, folder))
    assert prints[0].fingerprint == prints[7 * 43].fingerprint and prints[0].near_next < 0.5
    ids = sorted(texts, reverse=True)
    for i, after in zip(ids[:-1], ids[1:]):
        if i == rows[5][0] or after == rows[5][0]:
            continue  # the repeated row follows itself
        text, following = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (prints[i].n_chars, prints[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_pipeline_stages(spark, folder, rows):
    docs = queries.documents(spark, folder)
    for name, stage in corpus_pipeline.STAGES[1:4]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        kept = out.collect()
        assert {r.doc_id for r in kept} <= {r[0] for r in rows} and kept, name
        if name == "near-duplicates":
            assert sum(r.text == rows[0][1] for r in kept) == 1
        if name == "line dedup":
            passage = rows[40][1].split("\n")[1]
            assert sum(passage in (r.text or "") for r in kept) == 1
    tokens = corpus_pipeline.encode(spark, docs, folder)
    assert tokens.count() == len(rows) and {"ids", "n_tokens"} <= set(tokens.columns)


def test_pipeline_on_empty_tables(spark, empty):
    assert corpus_pipeline.run(spark, empty).count() == 0
