"""Line-first quality rules.

Every line of a document is judged on its own: by its punctuation, as
navigation, and as boilerplate. Failing lines are removed first; a document is
then rejected when too little of its text is left, or when its base figures
(few words, many repeated word windows) rule it out.

All rules are column expressions over one row, so the work is one scan without
a shuffle, whatever the number or the length of the documents.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.llm.common import WORD_SPACE, let, rows_where, table, word_list

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A document goes when less than this share of its text is left after line cleaning.
MIN_TEXT_LEFT = 0.6

SYMBOLS = r"[#*$%&|<>]"
#: Marks that prose uses rarely: symbols, and exclamation or question marks in a row.
LOUD_MARKS = r"[#*$%&<>=~^{}\\@_+]+|[!?]{2,}"
#: What stands between the entries of menus, breadcrumbs and tag lists.
MENU_MARKS = r"[|»›•·]| [>/] "
SENTENCE_END = r"""[.!?…:;。！？]["'”’»)\]*]*\s*$"""
#: Letters of scripts that put no blanks between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Phrases of page furniture in English, German, French and Spanish, compared in lower case.
BOILERPLATE = ("accept cookies", "accept all cookies", "use cookies", "uses cookies", "cookie policy", "cookie settings",
               "privacy policy", "terms of use", "terms of service", "enable javascript", "javascript is disabled",
               "subscribe to our newsletter", "click here", "read more", "skip to content", "skip to main content",
               "back to top", "lorem ipsum",
               "verwendet cookies", "verwenden cookies", "cookies akzeptieren", "alle cookies", "cookie-einstellungen",
               "datenschutzerklärung", "nutzungsbedingungen", "javascript aktivieren", "newsletter abonnieren",
               "newsletter anmelden", "hier klicken", "klicken sie hier", "weiterlesen", "zum inhalt springen", "zurück nach oben",
               "utilise des cookies", "utilisons des cookies", "accepter les cookies", "accepter tous les cookies",
               "paramètres des cookies", "politique de confidentialité", "conditions d'utilisation", "activer javascript",
               "abonnez-vous à notre newsletter", "inscrivez-vous à notre newsletter", "cliquez ici", "lire la suite",
               "aller au contenu", "retour en haut",
               "utiliza cookies", "utilizamos cookies", "usamos cookies", "aceptar cookies", "aceptar las cookies",
               "aceptar todas las cookies", "política de cookies", "política de privacidad", "términos de uso",
               "condiciones de uso", "active javascript", "suscríbete a nuestro boletín", "suscríbase a nuestro boletín",
               "haz clic aquí", "haga clic aquí", "leer más", "saltar al contenido", "volver arriba")
#: Longer lines are prose that mentions such a phrase.
MAX_FURNITURE_WORDS = 40


def _has_boilerplate(text: Column) -> Column:
    return let(F.lower(text), lambda t: reduce(or_, [t.contains(phrase) for phrase in BOILERPLATE]))


def _line_passes(line: Column, furnished: Column, unspaced: Column) -> Column:
    """Whether a line is kept. Blank lines are: they carry the paragraphs.

    ``furnished`` says whether the document holds a boilerplate phrase at all,
    ``unspaced`` whether it holds letters of scripts without blanks; each of
    these counts as a word.
    The first test is cheap and clears most lines of prose.
    """
    def judged(words: Column) -> Column:
        loud = F.regexp_count(line, F.lit(LOUD_MARKS)) * 3 > words
        menu = let(F.regexp_count(line, F.lit(MENU_MARKS)), lambda n: (n >= 2) & (n * 4 > words))
        label = (words < 4) & ~line.rlike(SENTENCE_END) & (F.btrim(line, F.lit(WORD_SPACE)) != "")
        furniture = furnished & (words < MAX_FURNITURE_WORDS) & _has_boilerplate(line)
        return ~(label | furniture | (line.rlike(f"{LOUD_MARKS}|{MENU_MARKS}") & (loud | menu)))

    letters = F.when(unspaced, F.regexp_count(line, F.lit(UNSPACED))).otherwise(F.lit(0))
    return let(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1 + letters, judged)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text holds at least twice."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(
            p, lambda e, k: (F.get(p, k - 1)["h"] == e["h"]) | (F.get(p, k + 1)["h"] == e["h"])))
        starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, start, lambda a, s: F.struct(
            (s + WINDOW).alias("end"), (a["n"] + s + WINDOW - F.greatest(s, a["end"])).alias("n")))["n"]

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    found = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(found)


def assess(text: Column) -> Column:
    """The figures and the verdict of one text as a struct.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word equal to an earlier line),
    ``n_repeat_words``, ``base_failed``, ``text_left`` (share of the
    characters that line cleaning leaves), ``kept`` and ``clean_text``.
    A null text counts as empty: no words, so it fails.
    """
    text = F.coalesce(text, F.lit(""))

    def figures(words: Column, lines: Column) -> Column:
        return let(F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
            let(F.filter(lines, lambda l: F.btrim(l, F.lit(WORD_SPACE)) != ""),
                lambda l: F.size(l) - F.size(F.array_distinct(l))).alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            let(F.struct(_has_boilerplate(text).alias("furnished"), text.rlike(UNSPACED).alias("unspaced")),
                lambda has: F.array_join(F.filter(lines, lambda l: _line_passes(l, has["furnished"], has["unspaced"])), "\n"))
            .alias("clean_text")), verdict)

    def verdict(f: Column) -> Column:
        failed = (f["n_words"] < MIN_WORDS) | (f["n_repeat_words"] * 100 > f["n_words"] * MAX_REPEATED_PERCENT)
        left = F.when(f["n_words"] > 0, F.length(f["clean_text"]) / F.length(text)).otherwise(F.lit(0.0))
        return let(left, lambda share: F.struct(
            *[f[c].cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"), share.alias("text_left"),
            (~failed & (share >= MIN_TEXT_LEFT)).alias("kept"), f["clean_text"].alias("clean_text")))

    return let(word_list(text), lambda words: let(F.split(text, "\n"), lambda lines: figures(words, lines)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failing lines removed; columns as they came.

    Extra columns stay as they are. ``n_chars``, where there is one, follows the new text.
    """
    good = rows_where(docs, assess(F.col("text")), lambda found: found["kept"])
    new = {"text": F.col("found.clean_text"), "n_chars": F.length("found.clean_text").cast("long")}
    return good.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and the verdict for every document."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", assess(F.col("text")).alias("found")).select("doc_id", "found.*").drop("clean_text")
