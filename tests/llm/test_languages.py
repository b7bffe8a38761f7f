import pytest

from sparkwright.llm import languages

EN = "the house and the garden were in the shade of the old trees when they came home from the market {}"
DE = "das haus und der garten lagen im schatten der alten bäume als sie vom markt nach hause kamen {}"
SCHEMA = "key bigint, text string, declared string, host string, suffix string"


def made_up_rows():
    rows = [(i, (DE if i % 3 == 0 else EN).format(i), "de" if i % 3 == 0 else "en", f"{'berlin' if i % 3 == 0 else 'news'}{i % 5}",
             "de" if i % 3 == 0 else "com") for i in range(150)]
    # Declared wrongly, and without any words.
    return rows + [(900, DE.format(1), "en", "berlin0", "de"), (903, "12 !", "de", "berlin0", "de"), (904, None, None, None, None)]


def test_evidence_is_fused(spark):
    got = {r.key: r for r in languages.identify(spark.createDataFrame(made_up_rows(), SCHEMA)).collect()}
    assert len(got) == 153
    assert all(got[i].language == ("de" if i % 3 == 0 else "en") for i in range(150))
    assert got[900].language == "de" and got[903].language == got[904].language == "und"


def test_host_prior_moves_a_text_that_says_little(spark):
    rows = made_up_rows()
    on = {host: languages.identify(spark.createDataFrame([*rows, (950, "xq", None, host, suffix)], SCHEMA)).where("key = 950").first()
          for host, suffix in (("berlin3", "de"), ("news2", "com"))}
    assert on["berlin3"].language == "de" and on["news2"].language == "en"
    assert on["berlin3"].text_language == on["news2"].text_language


def test_a_rare_language_of_a_large_corpus_is_known(spark):
    english = spark.range(20_000).selectExpr("id as key", f"format_string('{EN.format('%s')}', id) as text", "'en' as declared",
                                             "'h' as host", "'com' as suffix")
    german = spark.createDataFrame([(-i, DE.format(i), "de", "h", "com") for i in range(1, 13)], SCHEMA)
    rows = english.unionByName(german)
    assert languages.train(rows, max_rows=1000).languages == ["de", "en"]
    assert {r.language for r in languages.identify(rows).where("key < 0").collect()} == {"de"}


def test_declared_tags(spark):
    tags = ["en-US", " DE ", "fr_FR", "", None, "x", "123"]
    frame = spark.createDataFrame([(t,) for t in tags], "tag string")
    got = [r[0] for r in frame.select(languages.declared_language(frame.tag)).collect()]
    assert got == ["en", "de", "fr", None, None, None, None]


def test_odd_documents(spark):
    docs = spark.createDataFrame([(1, EN.format(1), "en", "s", 1), (1, EN.format(1), "en", "s", 1), (2, None, None, None, None),
                                  (None, "", "en", None, 0), (3, EN.format("a " * 100_000), "en", "s", 3)],
                                 "doc_id bigint, text string, lang string, source string, probability int")
    kept = languages.drop_undetermined(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 1, 3]
    assert languages.drop_undetermined(docs.limit(0)).count() == 0
    assert languages.drop_undetermined(docs.withColumn("lang", docs.lang.substr(0, 0))).count() == 5


def test_documents_and_pages(spark, sf001):
    got = languages.corpus_languages(spark, sf001).toPandas()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").toPandas()
    joined = got.merge(docs, on="doc_id")
    assert len(joined) == len(docs) and (joined.language == joined.lang).mean() > 0.99
    assert got.page_id.notna().sum() == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert got.probability.between(0, 1 + 1e-9).all() and pytest.approx(0, abs=0.01) == (got.language == "und").mean()
