"""The text operators against brute force, round trips and hand-made cases.

All texts, pages and personal data here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from hydrospark.llm import components, decontamination, language_id, main_text, near_duplicates, packing, personal_data, quality_model, quality_rules, token_counts, tokens

ODD_TEXTS = [None, "", " \n\t", "word", "a b c", "…", "x" * 200_000, "one two three four five six seven eight nine ten " * 4, "La niña ÉTÉ 日本 ok,fine <|endoftext|> it's\x1cend"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated rows, and a column that clashes with the operators' own."""
    rows = [(k, t, None if k % 3 == 0 else "host", "en", -1, "x") for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, source string, lang string, n_words int, _key string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures_equal_plain_counting(spark, odd, small_dir):
    docs = odd.select("doc_id", "text", "source").union(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source"))
    for row in quality_rules.measured(docs).collect():
        found, seen = _words(row.text), set()
        places: dict[tuple, list[int]] = {}
        for k in range(len(found) - 4):
            places.setdefault(tuple(found[k : k + 5]), []).append(k)
        covered = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(5)}
        repeated = sum(line in seen or seen.add(line) is not None for line in (row.text or "").split("\n") if _words(line))
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(found), sum(map(len, found)), repeated, len(covered))


def test_a_bad_host_takes_its_passing_documents_along(spark):
    good = "these are quite enough different words to pass every single rule here"
    rows = [(k, "bad" if k < 400 else "good", "no" if k % 10 and k < 400 else good) for k in range(800)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {(r.source, r.kept) for r in judged.select("source", "kept").distinct().collect()} == {("bad", False), ("good", True)}


def test_near_duplicate_groups_equal_all_pairs(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefg", k=5))
    texts: list[str | None] = [None, "", "one two", "One TWO"]
    for _ in range(12):
        base = [word() for _ in range(r.randint(5, 120))]
        for _ in range(r.randint(1, 12)):
            copy = list(base)
            for _ in range(r.randint(0, 5)):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = _words((t or "").lower())
        sets.append({tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle=4)
    assert sorted(map(tuple, found.collect())) == [(k, len(s), g, k == g) for k, (s, g) in enumerate(zip(sets, group))]


def test_texts_that_resemble_only_one_of_a_large_group_are_linked(spark):
    # Made-up texts: each adds a sixth of its own to a bare one. Of a second such group the bare one is missing, but two pairs share more.
    bare = [f"w{k}" for k in range(100)]
    own = lambda k, n: [f"x{k}-{j}" for j in range(n)]
    texts = [bare + own(k, 20) for k in range(1500)]
    apart = [[f"v{j}" for j in range(100)] + own(f"y{k}", 20) for k in range(300)]
    apart += [apart[7][:-6] + own("z", 6), apart[200][:-6] + own("zz", 6)]
    rows = [(k, " ".join(t)) for k, t in enumerate([*texts, *apart, bare])]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=4).collect()}
    expected = {k: 0 if k < 1500 else k for k in range(1800)} | {1800: 1507, 1801: 1700, 1802: 0}
    assert found == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(9, k) for k in range(10, 40)]
    random.Random(2).shuffle(links)
    found = components.components(spark.createDataFrame(links, "a long, b long").repartition(7))
    assert {(r.node, r.component) for r in found.collect()} >= {(160, 100), (130, 100), (39, 9), (10, 9)}


def test_token_files_and_counts_equal_the_library(spark, odd, small_dir, tmp_path):
    docs = odd.select("doc_id", "text").distinct().union(spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    library = tokens.load(tokens.vocabulary())
    expected = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    rows = tokens.with_starts(tokens.write_tokens(docs, str(tmp_path / "tokens"), tokens.vocabulary())).orderBy("doc_id").collect()
    start = 0
    for row in rows:
        assert (row.start, row.tokens) == (start, [*expected[row.doc_id], tokens.END_ID])
        start += row.n_tokens
    for common in (0, 50, 500_000):
        counted = token_counts.token_counts(docs, tokens.vocabulary(), common=common).collect()
        assert {r.doc_id: r.n_tokens for r in counted} == {k: len(v) for k, v in expected.items()}


def test_token_files_can_be_read_selectively(spark, tmp_path):
    docs = spark.range(5000).selectExpr("id AS doc_id", "repeat('some words here, ', 1 + cast(id % 50 AS int)) AS text")
    tokens.write_tokens(docs, str(tmp_path / "tokens"), tokens.vocabulary())
    for file in (tmp_path / "tokens").glob("*.parquet"):
        group = parquet.read_metadata(file).row_group(0)
        columns = {c.path_in_schema: c for c in map(group.column, range(group.num_columns))}
        assert all(c.has_column_index and c.has_offset_index for c in columns.values())
        assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
        assert {"DELTA_BINARY_PACKED"} == {e for e in columns["doc_id"].encodings if e.startswith(("DELTA", "PLAIN", "RLE_D"))}
        assert columns["n_tokens"].total_compressed_size < columns["tokens.list.element"].total_compressed_size


def test_unseen_words_are_encoded_like_whole_texts():
    table = tokens.WordIds(tokens.vocabulary())
    r = random.Random(3)
    texts = ["".join(r.choices(["a", "A", "ß", " ", ",", ".", "'s", "\u0301", "é", "\n", "1", "%", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "İ", "Σ"], k=30)) for _ in range(600)]
    ids = [np.array(table.library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert table.encode([t.encode() for t in texts]) == ids
    assert table.encode([None, b"", b" \t"]) == [b""] * 3


def test_remembered_words_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 6)
    table, unseen = tokens.WordIds(tokens.vocabulary()), []
    monkeypatch.setattr(table, "_encoded", lambda words, encoded=table._encoded: unseen.append(words) or encoded(words))
    long = "x" * (tokens.LONGEST_KNOWN + 1)
    texts = pa.array([f"Olá, the café. {long}".encode(), None, b"the the,"], pa.binary())
    expected = [len(table.library.encode((t or b"").decode(), add_special_tokens=False).ids) for t in texts.to_pylist()]
    assert [table.lengths(texts).tolist() for _ in range(2)] == [expected] * 2
    assert table.lengths(pa.array([b"one two three four"], pa.binary())).tolist() == [4]
    assert [len(words) for words in unseen] == [6, 1, 4]  # the long word is not remembered
    assert len(table.known) == len(table.known_ids) == 6


def test_checksums_cover_the_ids_as_unsigned_integers():
    assert tokens._checksums(pa.array([[1, 2], []], pa.list_(pa.int32()))).to_pylist() == [zlib.crc32(b"\1\0\0\0\2\0\0\0"), 0]


def test_bucket_lengths_are_optimal():
    r = random.Random(2)
    for _ in range(60):
        counts = {r.randint(1, 40): r.randint(1, 50) for _ in range(r.randint(1, 8))}
        buckets, lengths = r.randint(1, 4), sorted({*counts})
        padded = lambda chosen: sum(n * min(x for x in chosen if x >= k) for k, n in counts.items())
        best = min(padded((*c, lengths[-1])) for j in range(min(buckets, len(lengths))) for c in itertools.combinations(lengths[:-1], j))
        assert padded(packing.best_lengths(counts, buckets)) == best


def test_packing_keeps_every_token_within_the_budget(odd):
    rows = packing.pack(odd, tokens.vocabulary(), buckets=3, max_length=64, batch_tokens=256).toPandas()
    table = tokens.word_ids(tokens.vocabulary())
    assert rows.length.sum() == sum(len(ids) // 4 + 1 for ids in table.encode([(t or "").encode() for t in [*ODD_TEXTS, ODD_TEXTS[4]]]))
    assert not rows.duplicated(["bucket_length", "batch", "slot"]).any()
    assert (rows.groupby(["bucket_length", "batch"]).bucket_length.sum() <= 256).all()


def test_edited_benchmark_items_are_found(spark):
    r = random.Random(3)
    item = [f"{a}{b}" for a, b in zip(r.choices("bcdfg", k=40), r.choices(["ra", "lo", "mi", "tu"], k=40))]
    item = [w + str(k) for k, w in enumerate(item)]
    edited = item[:12] + ["new"] + item[13:25] + item[26:]
    around = " ".join(f"word{k}" for k in range(50))
    docs = [(1, f"{around} {' '.join(edited).upper()}! {around}"), (2, around), (3, None), (4, " ".join(item[:15])), (5, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "word1 word2")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert [(m.doc_id, m.item_id, m.edits) for m in sorted(found)] == [(1, 7, 2), (1, 9, 0), (2, 9, 0)]
    kept = decontamination.without_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {d.doc_id for d in kept.collect()} == {3, 4, 5}


def _found_items(items, texts):
    index = decontamination.ItemIndex(list(range(len(items))), pa.array([" ".join(x) for x in items]))
    data = pa.array([" ".join(x) for x in texts]).cast(pa.large_binary())
    return [{m["item"]: m["edits"] for m in found} for piece in decontamination.words.pieces(data) for found in index.matches(*piece)]


def test_short_benchmark_items_are_found_only_as_they_are():
    items = [[f"i{n}w{k}" for k in range(n)] for n in range(1, 11)]
    whole = [["before", *x, "after"] for x in items]
    edited = [["before", *x[:-1], "other"] for x in items]
    assert _found_items(items, whole + edited) == [{k: 0} for k in range(10)] + [{}] * 10


def test_items_with_all_allowed_edits_are_found_at_every_length():
    r = random.Random(8)
    for n in (11, 15, 20, 24, 25, 30, 44):
        items = [[f"w{r.randrange(10**6)}" for _ in range(n)] for _ in range(200)]
        texts = []
        for x in items:
            copy = list(x)
            for k in sorted(r.sample(range(n), n // 5), reverse=True):
                copy[k : k + 1] = r.choice([[], ["new"], [copy[k], "new"]])
            texts.append(["around"] * r.randrange(40) + copy + ["around"] * 40)
        assert all(k in found for k, found in enumerate(_found_items(items, texts))), n


def test_word_edit_distance_equals_the_plain_table():
    r = random.Random(4)
    for _ in range(300):
        item, text = ([r.randint(1, 4) for _ in range(r.randint(low, 12))] for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.edit_distance_within(item, text)[0] == min(row)


def test_languages_of_held_out_and_mixed_texts(spark, small_dir, odd):
    docs = spark.read.parquet(f"{small_dir.rsplit('/', 1)[0]}/sf0.01/documents.parquet")
    learned = language_id.learn(docs.where("doc_id % 5 > 0"))
    held = language_id.identify(docs.where("doc_id % 5 = 0 AND lang IS NOT NULL AND text IS NOT NULL"), *learned)
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    found = {r.doc_id: r for r in language_id.identify(odd, *learned).collect()}
    assert [found[k].lang_pred for k in (0, 1, 2, 5)] == ["und"] * 4
    assert language_id.identify(odd, *language_id.learn(odd.limit(0))).where("lang_pred != 'und'").isEmpty()


def test_quality_scores_separate_labelled_documents(spark, small_dir, odd):
    folder = f"{small_dir.rsplit('/', 1)[0]}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = quality_model.score(docs, labels.where("doc_id % 3 > 0")).join(labels.where("doc_id % 3 = 0"), "doc_id")
    assert held.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.9
    assert quality_model.score(odd, labels.limit(0)).where("NOT kept").isEmpty()


def test_site_scores_equal_plain_sums(spark, small_dir, odd):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = quality_model.score(docs, labels).join(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.coalesce("lang", F.lit("")).alias("part")), "doc_id").toPandas()
    overall = found.own_score.mean()

    def shrunk(by: list[str], prior):
        sites = found.assign(prior=prior).groupby(by).agg(n=("own_score", "size"), s=("own_score", "sum"), within=("own_score", lambda p: ((p - p.mean()) ** 2).sum()), prior=("prior", "first"))
        within = sites.within.sum() / max(sites.n.sum() - len(sites), 1)
        between = (sites.n * (sites.s / sites.n - sites.prior) ** 2).sum() / sites.n.sum() - within * len(sites) / sites.n.sum()
        weight = min(1000.0, max(1.0, within / between)) if between > 0 else 1000.0
        return found[by].merge(sites.reset_index(), on=by), weight

    host, host_weight = shrunk(["host"], overall)
    part, part_weight = shrunk(["host", "part"], (host.s + overall * host_weight) / (host.n + host_weight))
    host_score = (host.s - found.own_score + overall * host_weight) / (host.n - 1 + host_weight)
    part_score = (part.s - found.own_score + host_score * part_weight) / (part.n - 1 + part_weight)
    assert np.allclose(found.host_score, host_score) and np.allclose(found.section_score, part_score)
    odds = found.own_score / (1 - found.own_score) * part_score / (1 - part_score) / (overall / (1 - overall))
    assert np.allclose(found.quality_score, odds / (1 + odds))


def test_a_site_can_change_a_verdict(spark):
    # Made-up texts: good ones are prose, bad ones shout; the doubtful text is a bit of both.
    good, bad, doubtful = "The river rose slowly after the rain had ended. " * 5, "BUY NOW!!! 100% $$$ WIN " * 5, "The river ROSE slowly!! after $ 20 days of rain. "
    texts = [(k, text, host, "en") for k, (text, host) in enumerate([(good, "fine"), (bad, "poor")] * 60)] + [(998, doubtful, "fine", "en"), (999, doubtful, "poor", "en")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, lang string")
    labels = docs.where("doc_id < 120").select("doc_id", (F.col("source") == "fine").cast("int").alias("quality"))
    fine, poor = quality_model.score(docs, labels).where("doc_id > 900").orderBy("doc_id").collect()
    assert np.isclose(fine.own_score, poor.own_score) and fine.kept and not poor.kept


def test_personal_data_formats_and_redaction(spark, odd):
    text = "mail a.b@c.org or +1 (999) 555-0100, host 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111; on 2021-03-05 token = \"9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c\""
    assert [(text[a:b], k) for a, b, k in personal_data.base_spans(text)] == [("a.b@c.org", "email"), ("+1 (999) 555-0100", "phone"), ("10.0.0.25", "ip"), ("4111 1111 1111 1111", "card")]
    row = personal_data.redact(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.text == "mail [email] or [phone], host 10.0.0.256 and [ip], card [card]; on 2021-03-05 token = \"[secret]\""
    assert sorted(map(str, personal_data.redact(odd).collect())) == sorted(map(str, odd.collect()))


def test_minimum_cut_equals_all_labellings():
    r = random.Random(4)
    for _ in range(200):
        supply = [r.uniform(-5, 5) for _ in range(r.randint(1, 6))]
        edges = {(i, j): r.uniform(0, 4) for i, j in itertools.combinations(range(len(supply)), 2) if r.random() < 0.5}
        cost = lambda keep: sum(abs(s) for s, k in zip(supply, keep) if (s > 0) != k) + sum(c for (i, j), c in edges.items() if keep[i] != keep[j])
        assert np.isclose(cost(main_text.minimum_cut(supply, edges)), min(map(cost, itertools.product((False, True), repeat=len(supply)))))


def test_page_text_without_what_surrounds_it(spark, small_dir):
    page = """<html><head><title>t</title></head><body><header class="site"><a href="/">Home</a></header><div class="sidebar"><p>Latest news of all kinds.</p></div>
    <div class="post-content"><h1>A &amp; B</h1><p>First <b>bold</b>er words<br>here.<p>Second part, long enough to be text.<div class="advert">Buy now!</div><p>Third&nbsp;part.</div>
    <section id="comments"><p>Great article, I liked it a lot.</p></section><form><p>Your name</p></form><footer>© X</footer><!-- <p>no</p> --><script>"</p><p>no"</script></body></html>"""
    weights = main_text.learn(spark.read.parquet(f"{small_dir}/pages.parquet"))
    assert main_text.main_text(page, weights) == "A & B First bolder words here. Second part, long enough to be text. Third part."
    article = "<p>The first part of a long article, with enough words to be read.</p><p>A second part follows it and ends here.</p>"
    plain = " ".join(re.sub("<[^>]*>", " ", article).split())
    for name in ("layout has-sidebar", "no-sidebar", "fixed-header"):
        for inner in ("main", "article", "div"):
            wrapped = f'<body><div class="{name}"><{inner}>{article}</{inner}><div class="sidebar"><p>Latest news of all kinds.</p></div></div><footer>© X</footer></body>'
            assert main_text.main_text(wrapped, weights) == plain
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, "<div>" * 3000)], "page_id long, html string")
    assert [(r.page_id, r.text, r.n_chars) for r in main_text.extract(pages, weights).collect() if r.page_id != 3] == [(1, "", 0), (2, "", 0), (4, "", 0)]


def test_articles_are_found_without_telling_names(spark, small_dir):
    pages = [r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").where("html IS NOT NULL").select("html").collect()]
    weights = main_text.learn(spark.read.parquet(f"{small_dir}/pages.parquet"))
    r = random.Random(5)
    unnamed = lambda page: re.sub('class="[^"]*"', lambda _: f'class="x{r.random():.6f}"', page)
    texts = [main_text.main_text(p, weights) for p in pages]
    assert [main_text.main_text(unnamed(p), weights) for p in pages] == texts
    plain = [unnamed(p).replace("<article", "<div").replace("</article", "</div") for p in pages]
    assert np.mean([t in main_text.main_text(p, weights) for t, p in zip(texts, plain)]) > 0.97


def test_a_short_block_follows_its_neighbours(monkeypatch):
    weights = [-2.0, 6.0, 0.0, -4.0, 0.0, 0.0, 0.0]  # long texts without links are content
    long = "one two three four five six seven eight nine ten eleven twelve " * 3
    page = f"<div><p>{long}</p><p>So it is.</p><p>{long}</p></div><ul><li><a>Home</a></li></ul>"
    assert [b.text for b, keep in zip(main_text.blocks(page), main_text.label(main_text.blocks(page), weights)) if keep] == [long.strip(), "So it is.", long.strip()]
    for edge in ("SIBLINGS", "NEIGHBOURS", "CONTAINER"):
        monkeypatch.setattr(main_text, edge, 0.0)
    assert main_text.main_text(page, weights) == f"{long.strip()} {long.strip()}"


def test_odd_markup_loses_no_text():
    text = lambda inner: main_text.main_text(f"<article>{inner}</article>", [0.0] * 7)
    assert text("<p>Energy is <math><mi>E</mi></math> times two.</p>") == "Energy is E times two."
    assert text(f'<p title="a > b {"x" * 9000} > c">Long value.</p>') == "Long value."
    assert text('<p class="a"">Stray quote.</p><p class="b">Next.</p>') == "Stray quote. Next."
    assert text("<p title='open>Never closed.</p>") == "Never closed."
    assert text("<svg/><p>After a picture.</p></x></div>") == "After a picture."
    assert main_text.main_text('<form id="all"><nav>Menu</nav><article><p>Inside.</p></article></form>', [0.0] * 7) == "Inside."
    assert main_text.main_text('<article><p>The text itself.</p></article><div id="comments"><article><p>Nice.</p></article></div>', [0.0] * 7) == "The text itself."


def test_a_page_of_a_megabyte_takes_seconds():
    unit = '<div><p>Some long sentence with quite a few words, about the matter at hand.</p></div><ul><li><a href="/x">Link</a></li></ul>'
    start = time.monotonic()
    main_text.main_text(unit * (1_000_000 // len(unit)), [-2.0, 6.0, 0.0, -4.0, 0.0, 0.0, 0.0])
    assert time.monotonic() - start < 10


def test_base_spans_equal_the_plain_patterns():
    r = random.Random(12)
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and personal_data.luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    for _ in range(6000):
        text = "".join(r.choices(["1", "25", "4111 1111 1111 1111", ".", "-", " ", "+", "@", "a", "é", "(", "255.", "b.c"], k=r.randint(1, 14)))
        expected = {(*m.span(), kind) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m[0])}
        assert set(personal_data.base_spans(text)) == expected


def test_a_text_of_many_numbers_is_searched_in_linear_time():
    text = " and ".join(f"{k:05}-{k * 7919 % 10**6:06}-{k % 9973:04}" for k in range(60_000)) + " x" + "y" * 90 + " (at) host.example"
    start = time.process_time()
    ((_, spans),) = personal_data.find_spans([text], *personal_data.model())
    assert time.process_time() - start < 60
    assert len(spans) > 30_000 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert (text.index("xy"), "contact") in {(a, kind) for a, _, kind in personal_data.proposals(text)}
