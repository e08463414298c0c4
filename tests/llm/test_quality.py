import re
from collections import Counter

from pyspark.sql import functions as F

from haulmetrics.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_figures(text):
    """The base figures, counted word by word."""
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_figures_equal_a_plain_count(spark, docs, sf01):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stored = spark.read.parquet(f"{sf01}/documents.parquet").select("text")
    rows = docs.select("text").union(stored).select("text", quality.assess(F.col("text")).alias("f")).collect()
    for row in rows:
        assert tuple(row.f[n] for n in names) == plain_figures(row.text)


def test_failing_lines_go_and_documents_that_lose_too_much(spark):
    # lines made up for this test
    prose = "The mill by the river was built of stone and still grinds the corn of seven farms."
    more = "Its wheel turns slowly in summer, when little water comes down from the hills."
    rows = [(1, f"Home | News | Sport | About\n{prose}\n\n{more}\nWe use cookies to improve this site.", 7),
            (2, f"BUY!! NOW!! CHEAP!! OFFER!! ENDS!! SOON!! CALL!! US!! NOW!! OK!!\nA short line ends here.", 7),
            (3, prose, 7), (4, None, 7)]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id int, text string, row int")).orderBy("doc_id").collect()
    assert [r.doc_id for r in kept] == [1, 3] and kept[0].row == 7
    assert kept[0].text == f"{prose}\n\n{more}" and kept[1].text == prose


def test_page_furniture_goes_in_each_language(spark):
    # lines made up for this test
    pages = [("Die Mühle am Fluss wurde aus Stein gebaut und mahlt noch immer das Korn von sieben Höfen weiter oben im Tal.",
              "Diese Website verwendet Cookies, um Ihnen den besten Service zu bieten."),
             ("Le moulin au bord de la rivière est en pierre et moud encore le grain de sept fermes de la haute vallée.",
              "Nous utilisons des cookies pour améliorer votre visite sur ce site."),
             ("El molino junto al río es de piedra y todavía muele el grano de siete granjas de la parte alta del valle.",
              "Suscríbete a nuestro boletín para recibir las últimas noticias."),
             ("The mill by the river was built of stone and still grinds the corn of seven farms further up the valley.",
              "This site uses cookies to give you the best service.")]
    docs = spark.createDataFrame([(i, f"{prose}\n{prose[::-1]}.\n{furniture}") for i, (prose, furniture) in enumerate(pages)],
                                 "doc_id int, text string")
    assert [r.text for r in quality.keep_good(docs).orderBy("doc_id").collect()] == [f"{p}\n{p[::-1]}." for p, _ in pages]


def test_scripts_without_blanks_lose_no_clean_lines(spark):
    # sentences made up for this test
    chinese = "\n".join(f"第{i}年河边的磨坊产量增加了{i}%，村民们都很高兴。" for i in range(12))
    thai = "\n".join(f"โรงสีริมแม่น้ำแห่งที่{i}ยังคงบดข้าวโพดให้ชาวบ้านทุกวัน" for i in range(12))
    docs = spark.createDataFrame([(1, chinese), (2, thai)], "doc_id int, text string")
    assert [r.text for r in quality.keep_good(docs).orderBy("doc_id").collect()] == [chinese, thai]


def test_no_documents(no_docs):
    assert quality.keep_good(no_docs).columns == no_docs.columns and quality.keep_good(no_docs).count() == 0
