"""Text quality, licences, page text and vector search on small made-up rows and held-out labels."""

from __future__ import annotations

import contextlib
import io
import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from verilake.llm import language_model
from verilake.llm.html_text import extract_text, train_extractor
from verilake.llm.language_model import classify_quality, common_scores, gram_counts, gram_rows, keep_likely, kneser_ney, score_common, table_of, wanted_keys
from verilake.llm.license_scan import NOTICES, read_notices, scan_licenses
from verilake.llm.line_quality import keep_good, line_features, line_quality, measure, train_field
from verilake.llm.topk_search import exact_top_k
from verilake.llm.words import text_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id long, quality int, toxic int"


def base_measures(text: str) -> tuple:
    words, seen, copies = WORD.findall(text), set(), 0
    for line in filter(WORD.search, text.split("\n")):
        copies += line in seen
        seen.add(line)
    windows = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
    repeated = {k for j in range(len(words) - 7) if windows[tuple(words[j:j + 8])] > 1 for k in range(j, j + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_base_measures_match_brute_force(spark, documents, nothing, texts):
    field = train_field(documents, spark.createDataFrame([], LABELS))
    rows = line_quality(documents, field).collect()
    assert Counter(tuple(r)[:7] for r in rows) == Counter((i, *base_measures(text or "")) for i, text in texts)
    assert all(r.kept == (not r.base_failed) for r in rows)
    assert keep_good(documents, field).count() == sum(r.kept for r in rows)
    assert line_quality(nothing, field).count() == 0


def test_line_features_of_many_texts_take_little_memory():
    texts = ["".join(map(chr, row)) for row in np.random.default_rng(6).choice([10, 32, 97, 98, 99, 100], (800, 6000), p=[0.01, 0.19, 0.2, 0.2, 0.2, 0.2])]
    whole = measure(text_of(pa.array(texts)))
    tracemalloc.start()
    features, lines = line_features([pa.record_batch({"text": texts})])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(features, whole.features) and np.array_equal(lines, whole.lines)
    assert peak < 100_000_000


def test_classifiers_hold_on_labels_they_did_not_see(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    known, held = labels.where("doc_id % 3 <> 0"), labels.where("doc_id % 3 = 0")
    # Toxic documents of good quality are to be rejected by the classifier, so they have a test of their own.
    for verdicts, judged in ((line_quality(documents, train_field(documents, known)).where("not base_failed"), held),
                             (classify_quality(documents, known), held.where("quality = 0 or toxic = 0"))):
        rows = verdicts.join(judged, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
        share = {r.quality: r.kept for r in rows}
        assert share[1] >= 0.97 and share[0] <= 0.35


def test_toxic_words_in_normal_prose_are_rejected(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    verdicts = classify_quality(documents, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1 and quality = 1"), "doc_id")
    share = {r.toxic: r.kept for r in verdicts.groupBy("toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[0] >= 0.98 and share[1] <= 0.25


def test_perplexity_uses_every_ngram_of_the_model(spark):
    # Made-up text in a large alphabet: nearly every run of four characters is a different one.
    text = "".join(map(chr, np.random.default_rng(5).integers(0x4E00, 0x5E00, 60_000)))
    frame = spark.createDataFrame([(1, text, "zh")], "doc_id long, text string, lang string")
    model = {r.gram: r for r in kneser_ney(gram_counts(frame.select("text"))).collect()}
    want = math.exp(-sum(math.log(model[text[i:i + 4]].chance) for i in range(len(text) - 3)) / (len(text) - 3))
    got = classify_quality(frame, spark.createDataFrame([(1, 1, 0)], LABELS)).first().perplexity
    assert math.isclose(got, want, rel_tol=1e-6)


def test_rare_ngrams_have_the_chances_of_the_whole_model(spark, documents, monkeypatch):
    labels = spark.createDataFrame([(i * 3 + 1, 1, 0) for i in range(0, 45, 2)], LABELS)
    verdicts = []
    for most in (0, 300, 1 << 19):
        monkeypatch.setattr(language_model, "COMMON_GRAMS", most)
        rows = classify_quality(documents, labels).collect()
        verdicts.append(sorted((str(r.doc_id), r.kept, round(r.perplexity or 0, 6), round(r.limit, 6)) for r in rows))
    assert verdicts[0] == verdicts[1] == verdicts[2] and len({perplexity for _, _, perplexity, _ in verdicts[0]}) > 20


def test_only_runs_with_rare_ngrams_leave_their_place():
    # Made-up rows; the common n-grams are those of the first one.
    rows = ["the end is near", "the end, is near", "", "abc", "the énd is near", "nothing of it"]
    text = text_of(pa.array(rows))
    known = wanted_keys(text_of(pa.array(rows[:1])))
    sizes, logs, runs = score_common(text, table_of(known, np.full(len(known), 0.5), np.ones(len(known))))
    assert sizes.tolist() == [len(row) for row in rows]
    assert runs.to_pylist() == [[], ["end, is"], [], [], ["he énd "], ["nothing of it"]]
    assert np.allclose(logs / math.log(0.5), [12, 9, 0, 0, 8, 0])


def test_counting_and_scoring_a_batch_take_little_memory():
    batch = pa.record_batch({"text": ["".join(map(chr, row)) for row in np.random.default_rng(5).integers(97, 105, (1000, 6000))]})
    table = table_of(np.arange(1, 9, dtype=np.uint64), np.full(8, 0.5), np.ones(8))
    for run in (gram_rows, lambda batches: (part for part, _ in common_scores(batches, table, table))):
        tracemalloc.start()
        rows = sum(part.num_rows for part in run([batch]))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows >= 1000 and peak < 80_000_000


def test_texts_are_not_shuffled_for_their_verdicts(spark):
    documents, plan = spark.createDataFrame([(1, "some words", "en")], "doc_id long, text string, lang string"), io.StringIO()
    with contextlib.redirect_stdout(plan):
        classify_quality(documents, spark.createDataFrame([(1, 1, 0)], LABELS)).explain(mode="formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert shuffled and not any(re.search(r"\btext#", columns) for columns in shuffled)


def test_texts_without_labels_or_words_are_kept(spark, documents, nothing, texts):
    assert keep_likely(documents, spark.createDataFrame([], LABELS)).count() == len(texts)
    labels = spark.createDataFrame([(1, 1, 0), (4, 1, None), (7, 1, 1), (None, 1, 0)], LABELS)
    rows = classify_quality(documents, labels).collect()
    assert len(rows) == len(texts) and all(r.kept for r in rows if r.perplexity is None)
    assert classify_quality(nothing, labels).count() == 0


def test_notices_are_found_whole_and_changed(spark, documents):
    rows = [(1, f"some words {NOTICES['Apache-2.0'].upper()}, and more. {NOTICES['MIT']}"), (2, NOTICES["BSD"].replace("source", "any")),
            (3, "licensed the under version"), (4, None), (5, "")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in got) == [(1, "Apache-2.0", 2), (1, "MIT", 11), (2, "BSD", 0)]
    assert scan_licenses(documents).count() == 0


def test_notices_of_other_licences_get_no_wrong_name(spark):
    rows = [(1, "Released under the BSD License."), (2, "Licensed under CC BY 4.0"), (3, NOTICES["GPL-3.0"].replace("3", "2")),
            (4, NOTICES["GPL-3.0"].replace("3", "3.0")), (5, "Released under the MIT Licence.")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(4, "GPL-3.0"), (5, "MIT")]


def test_close_and_changed_notices_are_all_found(spark):
    changed = NOTICES["BSD"]
    for word in ("Redistribution", "source", "binary", "modification"):
        changed = changed.replace(word, "other", 1)
    rows = [(1, f"{NOTICES['MIT']} x {NOTICES['MIT']} {NOTICES['MIT']}"), (2, changed)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in got if r.doc_id == 1) == [(1, "MIT", 0), (1, "MIT", 6), (1, "MIT", 11)]
    assert [r.license for r in got if r.doc_id == 2] == ["BSD"]


def test_whole_licences_and_headers_are_told_apart(spark, tmp_path):
    known = [(name, text.replace("{", "").replace("}", "")) for name, text in read_notices()]
    rows = [(i, f"Copyright someone. {text} Some code follows here.") for i, (_, text) in enumerate(known)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.first_word, r.coverage) for r in got) == [(i, name, 2, 1.0) for i, (name, _) in enumerate(known)]
    # A made-up licence, read from a file of the user's own.
    own = tmp_path / "own.json"
    own.write_text('{"House-1": ["You may read this text at home on {Sundays} only."]}')
    texts = spark.createDataFrame([(1, "You may read this text at home on Sundays only."), (2, "You may read this text at home on Mondays only.")],
                                  "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in scan_licenses(texts, read_notices(own)).collect()] == [(1, "House-1")]


def test_pages_give_their_article_alone(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
            "<article><h1>Caf&eacute; &amp; bar</h1><p>One\n  line,<br>two <b>lines</b>.<p>Next one.</article>"
            "<section id=comments><p>I agree with this, really.</p></section><aside>More</aside><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", page, 5)] * 2 + [(2, None, None, 1), (None, "v", "", 2)], "page_id long, url string, html string, text int")
    got = sorted(map(tuple, extract_text(pages, train_extractor(pages)).collect()), key=str)
    text = "Café & bar\n\nOne line, two lines.\n\nNext one."
    assert got == sorted([(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_text(pages.limit(0), train_extractor(pages.limit(0))).count() == 0


def test_pages_without_telling_names_give_their_article(spark, data_root):
    # Made-up pages: wrappers and headers with misleading names, menus and adverts without any name.
    text = ("<p>The council met on Monday to discuss the new bridge, which is to open in May. Costs have risen, members said.</p>"
            "<p>Work began two years ago. It was to end last autumn, but floods came first.</p>")
    menu = "<div class=x1><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li><li><a href=/c>Sport</a></li></ul></div>"
    advert = "<div class=x2>Buy cheap shoes today</div>"
    pages = [f"<div class='has-sidebar'><article><h1>Bridge to open</h1>{text}</article></div>",
             f"<nav><a href=/>Home</a></nav><article><header class='entry-header'><h1>Bridge to open</h1></header>{text}</article>",
             f"{menu}{advert}<article><h1>Bridge to open</h1>{text}</article>",
             f"{menu}{advert}<div class=x3><h1>Bridge to open</h1>{text}</div><div class=x4>All about us</div>"]
    want = "\n\n".join(["Bridge to open", *text.removeprefix("<p>").removesuffix("</p>").split("</p><p>")])
    frame = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    for sample in (frame, spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")):
        assert {r.text for r in extract_text(frame, train_extractor(sample)).collect()} == {want}


def test_search_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=6).round(1).tolist()) for i in range(700)] + [(i, [0.5] * 6) for i in range(700, 760)]
    odd = [(760, None), (780, [math.nan] * 6), (781, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (782, [math.inf] * 6), (None, [1.0] * 6), (783, [])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    codes = np.floor(np.array([v for _, v in vectors], dtype=np.float32).astype(float) * 64).astype(int)
    want = []
    for i in range(0, 760, 20):
        scores = codes @ codes[i]
        want += [(i, rank, int(j), int(scores[j])) for rank, j in
                 enumerate([j for j in np.lexsort((np.arange(760), -scores)) if j != i][:20], 1)]
    assert sorted(map(tuple, exact_top_k(frame).collect())) == want
    assert exact_top_k(frame.limit(0)).count() == 0


def test_search_ranks_scores_of_any_size(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=5) * 10.0 ** rng.choice([0, 4, 7, 9, 30])).tolist()) for i in range(600)] + [(600, [3e38] * 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    codes = np.array([[int(np.floor(x * 64)) for x in np.array(v, dtype=np.float32).astype(float)] for _, v in rows], dtype=object)
    most, want = (1 << 63) - 1, []
    for i in range(0, 601, 20):
        scores = [max(-most, min(most, int(score))) for score in codes @ codes[i]]
        best = sorted((j for j in range(601) if j != i), key=lambda j: (-scores[j], j))[:20]
        want += [(i, rank, j, scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, exact_top_k(frame).collect())) == want
