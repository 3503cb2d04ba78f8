"""Corpus operators against plain Python versions, on small rows made up here."""

import hashlib
import ipaddress
import os
import random
import string
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import bpe, exact_dedup, language_id, line_dedup, minhash, mixing, pseudonyms, queries, repeats, simhash, toxicity

WORDS = "the river carries cold water past seven old mills and one new bridge".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(n))


def table(spark, rows, extra=True):
    """Rows ``(doc_id, text)``, with columns whose names operators also use."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({"size": F.lit("x"), "key": F.lit(1), "keep_id": F.lit(None).cast("int")}) if extra else df


def test_exact_duplicates(spark):
    rows = [(5, "a b"), (3, "ab"), (4, " a b"), (1, None), (2, ""), (9, "ab!"), (7, "x"), (7, "x"), (None, "ab")]
    got = exact_dedup.exact_duplicates(table(spark, rows), hash_all=True).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].keep_id for i in (5, 3, 4, None)] == [4] * 4 and by_id[4].kept and by_id[3].group_size == 4
    assert by_id[2].keep_id == 1 and by_id[9].group_size == 1 and by_id[9].kept
    assert sum(r.kept for r in got if r.doc_id == 7) == 1
    assert by_id[5].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def test_mixing_meets_capped_targets(spark):
    rng = random.Random(1)
    sizes = {"a": 400, "b": 20, None: 100, "c": 300}
    rows = [(i, prose(rng, rng.randrange(0, 40)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(10_000, None, "a"), (10_001, "", "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df, (5.0, 2.0, 1.0), 3.0, seed=4).select("doc.doc_id", "doc.source", "plan.*", "copies", mixing.word_count(F.col("doc.text")).alias("n")).collect()
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3
    total = Counter()
    for r in got:
        total[r[1]] += r.n
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, open_, left = {}, set(weight), sum(total.values())
    while True:  # the plain form of the rule
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] >= 3 * total[s]}
        if not over:
            break
        target |= {s: 3 * total[s] for s in over}
        left -= sum(3 * total[s] for s in over)
        open_ -= over
    target |= share
    for s in weight:
        assert abs(sum(r.n * r.copies for r in got if r[1] == s) - target[s]) <= 40
        assert all(abs(r.target - target[s]) < 1e-6 for r in got if r[1] == s)
    again = mixing.mix_sources(df.repartition(3), (5.0, 2.0, 1.0), 3.0, seed=4).select("doc.doc_id", "copies").collect()
    assert {r.doc_id: r.copies for r in got} == {r.doc_id: r.copies for r in again}


def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    letters = [chr(c) for c in range(1, 0x250)] + list("日本語Σςé́ß '")
    texts = ["", " ", "<|endoftext|>Hi <|end", "ΑΣ it's 'LL", "ab" * 3000, "x" * 500, *("".join(rng.choices(letters, k=30)) for _ in range(300)), prose(rng, 3000)]
    library = Tokenizer.from_file(path)
    rows = [*enumerate(texts), (9_999, None)]
    got = {r.doc_id: r for r in bpe.tokenize(table(spark, rows), path).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_line_dedup_against_all_earlier_lines(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefg ", k=rng.randrange(20, 60))) for _ in range(20)]

    def edited(line):
        letters = list(line)
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randrange(len(letters))
            letters[at : at + 1] = rng.choice(["", "x", letters[at] + "y"])
        return "".join(letters)

    rows = [(i, "\n".join(edited(rng.choice(base)) for _ in range(rng.randrange(0, 8)))) for i in range(40)] + [(40, None), (41, "\n\n"), (None, base[0])]
    got = {r.doc.doc_id: r for r in line_dedup.dedup_lines(table(spark, rows)).collect()}
    seen = []
    for i, text in rows:
        keep = []
        for line in (text or "").split("\n"):
            earlier = seen[: seen.index(line)] if line in seen else seen
            if len(line) < 24 or line not in seen and not any(distance(line, s) <= 2 for s in earlier):
                keep.append(line)
            if len(line) >= 24 and line not in seen:
                seen.append(line)
        assert got[i].text == (None if text is None else "\n".join(keep))


def test_lines_of_a_common_template(spark, monkeypatch):
    # Made-up template lines; few enough to compare all, so the limit for common segments is lowered.
    rng = random.Random(9)
    forms = ["Страница {} из каталога, обновлено сегодня", "page {} of the catalogue, printed today", "目录第 {} 页今天更新请查看首页的说明和联系方式谢谢😀"]
    lines = [rng.choice(forms).format(rng.randrange(10 ** rng.choice([2, 5]))) for _ in range(150)]
    lines += [line.replace("о", "ы", 1).replace("p", "", 1).replace("😀", "x") for line in lines[::5]]
    rows = [*enumerate(dict.fromkeys(lines))]

    def near(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1] <= 2

    expected = {i for i, line in rows if any(near(line, earlier) for _, earlier in rows[:i])}
    for limit in (1000, 3):
        monkeypatch.setattr(line_dedup, "HOT_LINES", limit)
        assert {r.doc.doc_id for r in line_dedup.dedup_lines(table(spark, rows)).collect() if r.n_near} == expected
    a, b = (line_dedup.character_counts(F.lit(forms[0].format(n))) for n in (11111, 22222))
    assert spark.range(1).select(a != b).first()[0]


def test_simhash_groups_are_all_reachable_links(spark):
    rng = random.Random(4)
    base = [prose(rng, 60).split() for _ in range(12)]
    rows = []
    for i in range(300):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))
    rows += [(300, None), (301, " "), (302, "One two"), (303, "one\ttwo")]

    def plain(text):
        w = (text or "").lower().split()
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))

    prints = np.array([plain(t) for _, t in rows], np.uint64)
    group = np.arange(len(rows))
    while True:
        new = np.array([group[np.bitwise_count(prints ^ p) <= 4].min() for p in prints])
        if (new == group).all():
            break
        group = new
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, rows)).collect()}
    assert all(int(got[i].fingerprint, 16) == int(prints[i]) and got[i].component_id == group[i] for i, _ in rows)


def test_repeated_passages_against_every_window(spark):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared = [text(n) for n in (390, 399, 400, 401, 900)]
    rows = []
    for i in range(80):
        parts = [text(rng.randrange(0, 300)) + rng.choice(shared)[rng.randrange(0, 100) :] for _ in range(rng.randrange(0, 4))]
        rows.append((i, "".join(parts)))
    rows += [(80, None), (81, ""), (82, "ab" * 500), (83, "x" * 400), (84, text(600_000) + shared[4]), (85, "Go on. " * 90), (85, "Go on. " * 90)]
    seen = Counter(hash(b[s : s + 400]) for _, t in rows for b in [(t or "").encode()] for s in range(len(b) - 399))
    got = {r.doc_id: r for r in repeats.remove_repeats(table(spark, rows)).collect()}
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for s in range(len(b) - 399):
            if seen[hash(b[s : s + 400])] > 1:
                gone[s : s + 400] = b"\1" * 400
        assert bytes(got[i].kept) == bytes(x for x, g in zip(b, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(b), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]))


def test_a_passage_in_all_texts_is_not_settled_in_one_task(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage, marks = text(700), string.ascii_letters + string.digits
    around = [(text(300) + m, m + text(300)) for m in marks]
    got = repeats.remove_repeats(table(spark, [(i, a + passage + b) for i, (a, b) in enumerate(around)]))
    assert {r.doc_id: bytes(r.kept).decode() for r in got.collect()} == {i: a + b for i, (a, b) in enumerate(around)}
    # Nothing is dealt out by the common text to a step that needs all its cells at once.
    assert "RepartitionByExpression" not in got._jdf.queryExecution().logical().toString()


def test_minhash_estimates_likeness(spark):
    rng = random.Random(6)
    rows = [(i * i, prose(rng, rng.choice([0, 1, 4, 5, 30, 400]))) for i in range(60)] + [(-3, None), (-2, prose(rng, 300)), (-1, prose(rng, 300))]
    got = {r.doc_id: r for r in minhash.fingerprints_with_edits(table(spark, rows)).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)

    def shingles(text):
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    for (i, text), (_, after) in zip(order, [*order[1:], order[0]]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        a, b = shingles(text), shingles(edited)
        assert got[i].edited == edited and got[i].n_chars == len(text)
        assert abs(got[i].near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.2


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data.
    text = "Call +1 (212) 555-0199 or mail jo.doe@mail.example.com; card 4111 1111 1111 1111, from 10.20.30.40 on 2024-02-29. Not a card: 4111111111111112, not a date: 2024-02-30."
    rows = [(1, text), (2, "Again 10.20.30.40, 4111 1111 1111 1111!"), (3, None), (4, "Nothing here. 12 apples"), (5, "10.20.30.41")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(table(spark, rows), "k").collect()}
    new = got[1].text
    assert got[1].pseudonyms == 5 and "4111111111111112" in new and "2024-02-30" in new
    assert not any(x in new for x in ("555-0199", "jo.doe", "4111 1111", "10.20.30.40", "2024-02-29"))
    ip, card = new.split("from ")[1].split(" on")[0], new.split("card ")[1].split(",")[0]
    assert got[2].text == f"Again {ip}, {card}!" and got[5].text != ip
    digits = [int(c) for c in reversed(card.replace(" ", ""))]
    assert len(card) == 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert (got[3].text, got[3].pseudonyms, got[4].text) == (None, 0, rows[3][1])


def test_cards_beside_other_numbers(spark):
    # Made-up texts around well-known test numbers of cards.
    card, amex = "4111 1111 1111 1111", "3782 822463 10005"
    texts = [card, f"{card} 12/27", f"7 {card}", "7 4111111111111111", "4111111111111111 5555555555554444", f"1234 {card}", f"{card}-9", f"{card} 10.20.30.40", f"1234 5678 9012 {amex}", "41 1111 1111 111111"]
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(table(spark, [*enumerate(texts)]), "k").collect()}
    new, plain = got[0].text, got[0].text.replace(" ", "")
    assert [got[i].text for i in (1, 2, 3, 5, 6)] == [f"{new} 12/27", f"7 {new}", f"7 {plain}", f"1234 {new}", f"{new}-9"]
    assert [got[i].pseudonyms for i in range(len(texts))] == [1, 1, 1, 1, 2, 1, 1, 2, 1, 1]
    assert got[4].text.startswith(f"{plain} ") and "5555555555554444" not in got[4].text
    assert got[7].text.startswith(f"{new} ") and got[8].text.startswith("1234 5678 9012 ") and amex not in got[8].text
    assert got[9].text.replace(" ", "") == plain


def test_phones_beside_other_numbers(spark):
    # Made-up phone numbers and addresses.
    phone, ip = "+1 (826) 555-4081", "190.137.223.204"
    texts = [phone, ip, f"{phone} {ip}", f"{phone} 24 apples", "(826) 555-4081", "826-555-4081", "call 826.555.4081.", "+44 20 7946 0958", f"+44 20 7946 0958 {ip}", "+44 20 7946 0958 2024-02-29", "(020) 7946 0958", "pages (1998) 345-367"]
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(table(spark, [*enumerate(texts)]), "k").collect()}
    new, address, abroad = got[0].text, got[1].text, got[7].text
    assert new != phone and address != ip and abroad != texts[7]
    assert [got[i].text for i in (2, 3, 4)] == [f"{new} {address}", f"{new} 24 apples", new[3:]]
    digits = "".join(c for c in new[3:] if c.isdigit())
    assert got[5].text == f"{digits[:3]}-{digits[3:6]}-{digits[6:]}" and got[6].text == f"call {digits[:3]}.{digits[3:6]}.{digits[6:]}."
    assert got[8].text == f"{abroad} {address}" and got[9].text.startswith(f"{abroad} ") and got[9].pseudonyms == 2
    assert got[10].text == f"(0{abroad[4:6]}){abroad[6:]}" and got[11].text == texts[11]


def test_accounts_addresses_and_dates_with_the_month_first(spark):
    # Made-up texts around published example numbers.
    texts = [
        "to DE89370400440532013000.", "DE89 3704 0044 0532 0130 00 EUR", "GB82 WEST 1234 5698 7654 32", "DE88370400440532013000",
        "at 2001:db8::1", "2001:0DB8:0:0:0:0:0:1, 2001:db8::2", "12:30:45 std::face a::b1 2001:db8", "12/31/1999", "31/12/1999", "12/31/1999 13/13/1999",
        "ID12 4111 1111 1111 1111",
    ]
    df = table(spark, [*enumerate(texts)]).withColumn("personal", F.lit("kept"))
    rows = pseudonyms.pseudonymize(df, "k").collect()
    got = {r.doc_id: r.text for r in rows}
    assert [r.pseudonyms for r in sorted(rows)] == [1, 1, 1, 0, 1, 2, 0, 1, 1, 1, 1] and {r.personal for r in rows} == {"kept"}
    plain = got[0][3:-1]
    assert plain != texts[0][3:-1] and got[1].replace(" ", "") == plain + "EUR" and got[2][5:9] == "WEST"
    for account in (plain, got[2].replace(" ", "")):
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    one, (same, other) = ipaddress.ip_address(got[4][3:]), map(ipaddress.ip_address, got[5].split(", "))
    assert one == same != other and int(one) >> 64 == int(other) >> 64 and str(one) != "2001:db8::1" and str(one)[0] == "2"
    month, day, _ = map(int, got[7].split("/"))
    assert month <= 12 < day and got[7] != texts[7] and got[9] == f"{got[7]} 13/13/1999" and got[8] != texts[8]
    assert got[10].startswith("ID12 ") and "4111 1111" not in got[10]


def test_month_first_dates_stay_apart(spark):
    days = spark.sql("SELECT explode(sequence(DATE'1990-01-01', DATE'1999-12-31')) AS d")
    texts = days.select(F.explode(F.array(F.date_format("d", "MM/dd/yyyy"), F.date_format("d", "dd/MM/yyyy"))).alias("text")).distinct()
    assert pseudonyms.pseudonymize(texts, "k").select("text").distinct().count() == texts.count()


def test_pseudonyms_need_a_key(spark, data_dir, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.raises(KeyError, match="PSEUDONYM_KEY"):
        queries.pseudonymized_documents(spark, f"{data_dir}/sf0.001")
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(table(spark, []), "")


def test_digit_permutation_is_one_to_one(spark):
    df = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert df.select(pseudonyms.permute_digits("k", "t", F.col("d")).alias("p")).distinct().count() == 1000


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    return docs, docs.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")


def test_learning_texts_are_not_shuffled(spark):
    rows = spark.range(3000).selectExpr("id", "concat('text ', id) AS text", "if(id % 3 = 0, 'de', 'en') AS lang")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    chosen = language_id.sample_texts(rows, sizes, 500)
    plan = chosen._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert all(400 < r["count"] < 600 for r in chosen.groupBy("lang").count().collect())


def test_languages_of_unseen_texts(spark, labelled):
    docs, _ = labelled
    model = language_id.learn(docs.filter("doc_id % 2 = 0"))
    unseen = docs.filter("doc_id % 2 = 1")
    right = language_id.identify(unseen, model).join(unseen.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(table(spark, [(1, None), (2, "12 !"), (3, "é")]), model).collect()}
    assert odd[1] == odd[2] == ("und", 0.0) and odd[3][0] in model.languages


def test_toxicity_of_unseen_texts(spark):
    insults = ["daftling", "grubface", "mudbrain", "oafish"]  # made up for the test
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randrange(20, 80)) + "".join(f" {rng.choice(insults)} {rng.choice(WORDS)}" for _ in range(3 * (i % 5 == 0))), i % 2, int(i % 5 == 0)) for i in range(900)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    chain = toxicity.fit_chain(rows.filter("doc_id % 3 != 0"), ("quality", "toxic"))
    unseen = rows.filter("doc_id % 3 = 0")
    got = toxicity.score(unseen, chain).join(unseen.select("doc_id", "toxic"), "doc_id").collect()
    clean, toxic = ([r.p_toxic for r in got if r.toxic == y] for y in (0, 1))
    assert np.mean([c < t for c in clean for t in toxic]) > 0.99
    assert np.mean(np.array(clean) < 0.12) > 0.97
    assert toxicity.score(table(spark, [(1, None), (2, "")]), chain).count() == 2
