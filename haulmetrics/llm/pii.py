"""Personal data: replace what is detected by surrogates of the same kind and form.

Detected are e-mail and IP addresses, phone and card numbers, keys and other
secrets, and names. A name is detected after a form of address; from there on
its parts are replaced wherever the document holds them, with or without one.
Each detection gives one or more identities: a phone number is the last ten
digits of its national part however it is written, a name is its given names
and its family name. Initials and particles such as "van" stay. An identity gets the same surrogate throughout the
corpus, derived from a secret key, so mentions of one person or account still
belong together.

Surrogates keep the form: digits stay digits and letters letters, punctuation
and case stay, names keep script and gender. They are checked against all
others and against the values found in the corpus; of two identities that drew
the same surrogate, one draws again until all are distinct.

Everything is DataFrame expressions. Only documents with a detection are
shuffled. Null texts stay null; extra columns stay as they are.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.llm.common import let, rows_where, stage, table

KEY_SETTING = "spark.haulmetrics.surrogateKey"

MALE = ("Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа")
NEUTRAL = ("Dr", "Prof")

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
SECRET = (r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])"
          r"""|(?<=(?:token|secret|password|api_key) ?[=:] ?["'])[^"'\s]{8,}+(?=["'])""")
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
#: National numbers as written in North America, France, Germany (and Britain) and Spain.
NATIONAL = (r"[2-9][0-9]{2}[2-9][0-9]{6}"
            r"|0[1-9](?:[ .-]?[0-9]{2}){4}"
            r"|(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}(?:[ -]| ?/ ?))[0-9](?:[ -]?[0-9]){4,8}|01[5-7][0-9]{8,9}"
            r"|(?![0-9]{3} [0-9]{3} 000)[6-9][0-9]{2}(?:[ -]?[0-9]{3}){2}|[6-9][0-9]{2}(?: [0-9]{2}){3}|[89][0-9] [0-9]{3} [0-9]{2} [0-9]{2}")
PHONE = (r"(?<![0-9A-Za-z+])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
         r"|\+[1-9](?:[ ./()-]{0,2}[0-9]){7,14}"
         rf"|(?<![0-9][ .,/-])(?:{NATIONAL})(?![ .,/-]?[0-9]))(?![0-9A-Za-z])")
#: What stands before a number's national part: the codes of countries that dial a 0 at home, and that 0.
DIALLED_FIRST = {True: "^(?:33|34|41|43|44|49)0?", False: "^0"}
NUMBER = r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9A-Za-z])"
#: International bank account numbers; most of their characters are digits.
ACCOUNT = (r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?=(?:[A-Z ]{0,6}[0-9]){8})(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])")
#: Long internet addresses: eight groups, or fewer around a double colon.
LONG_ADDRESS = (r"(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                r"|(?=[A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])")
#: One part of a name: Smith, McDonald, O'Neill, Anne-Marie.
NAME_PART = r"\p{Lu}(?:\p{L}++|(?=['’]\p{L}{3}))(?:['’]\p{L}{3,}+|-\p{Lu}\p{L}++)*+"
PARTICLE = "(?:van|von|der|den|de|del|la|di|da|du) "
#: A form of address, academic titles after it included.
ADDRESSED = rf"(?:{'|'.join(MALE + FEMALE + NEUTRAL)})(?!\p{{L}})\.?(?:[ \n](?:{'|'.join(NEUTRAL)})\.?(?= ))*+"
NAME = (rf"(?<!\p{{L}}){ADDRESSED}[ \n](?:\p{{Lu}}\. ?){{0,3}}"
        rf"(?:{PARTICLE}){{0,2}}{NAME_PART}(?: (?:\p{{Lu}}\. )?(?:{PARTICLE}){{0,2}}{NAME_PART}){{0,2}}")
ANY = "|".join((EMAIL, SECRET, ADDRESS, LONG_ADDRESS, ACCOUNT, PHONE, NUMBER, NAME))
#: A text without any of these characters or words holds nothing to detect; much cheaper than ANY.
HINT = rf"[0-9@]|token|secret|password|api_key|[a-f]{{32}}|[A-F]{{32}}|{'|'.join(MALE + FEMALE + NEUTRAL)}"

#: Syllables that surrogate names are made of, one for each hexadecimal digit.
SYLLABLES = {"latin": "ba de fi go lu ma ne pi ro su ta ve wi ka li no",
             "cyrillic": "ба де фи го лу ма не пи ро су та ве ви ка ли но"}
ENDINGS = {("latin", "f"): "na", ("latin", "m"): "rd", ("latin", "n"): "s",
           ("cyrillic", "f"): "на", ("cyrillic", "m"): "рд", ("cyrillic", "n"): "с"}


def _mentions(text: Column) -> Column:
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def _title(mention: Column) -> Column:
    return F.regexp_extract(mention, f"^{ADDRESSED}", 0)


def _untitled(mention: Column) -> Column:
    return F.regexp_replace(mention, f"^{ADDRESSED}", "")


def _script(name: Column) -> Column:
    return F.when(name.rlike(r"\p{IsCyrillic}$"), "cyrillic").otherwise("latin")


def _name_identities(mention: Column) -> Column:
    """``given-<script>-<gender>:<name>`` for all parts but the last, which is ``family-<script>-n:<name>``."""
    title = F.regexp_extract(mention, r"^\p{L}+", 0)
    gender = F.when(title.isin(*MALE), "m").when(title.isin(*FEMALE), "f").otherwise("n")
    return let(F.regexp_extract_all(_untitled(mention), F.lit(NAME_PART), F.lit(0)), lambda parts: F.transform(
        parts, lambda part, i: F.concat(F.when(i < F.size(parts) - 1, F.concat(F.lit("given-"), _script(part), F.lit("-"), gender))
                                        .otherwise(F.concat(F.lit("family-"), _script(part), F.lit("-n"))), F.lit(":"), F.lower(part))))


def _identities(mention: Column) -> Column:
    plain = F.lower(F.regexp_replace(mention, "[^0-9A-Za-z]", ""))
    national = (F.when(mention.startswith("+"), F.regexp_replace(plain, DIALLED_FIRST[True], ""))
                .otherwise(F.regexp_replace(plain, DIALLED_FIRST[False], "")))
    one = lambda kind, value: F.array(F.concat(F.lit(f"{kind}:"), value))
    return (F.when(mention.contains("@") & mention.rlike(_whole(EMAIL)), one("email", F.lower(mention)))
            .when(mention.rlike(_whole(ADDRESS)), one("ip", mention))
            .when(mention.rlike(_whole(PHONE)), one("phone", F.right(national, F.lit(10))))
            .when(mention.rlike(_whole(NAME)), _name_identities(mention))
            .otherwise(one("code", plain)))


def _surrogate(identity: Column, key: str, attempt: int) -> Column:
    """The ``attempt``-th surrogate of an identity, in the identity's own notation."""
    kind, value = F.substring_index(identity, ":", 1), F.substring_index(identity, ":", -1)
    keyed = lambda text: F.sha2(F.concat(F.lit(key), text), 256)
    digest = keyed(keyed(F.concat(identity, F.lit(f"#{attempt}"))))

    def drawn(hexes: Column) -> Column:
        def letter(c: Column, i: Column) -> Column:
            h = F.substring(hexes, i % 64 + 1, F.lit(1))
            return (F.when(c.rlike("[0-9]"), F.translate(h, "abcdef", "274961"))
                    .when(c.rlike(r"\p{L}"), F.translate(h, "0123456789", "fbdacefbda")).otherwise(c))

        alike = lambda text: F.array_join(F.transform(F.split(text, ""), letter), "")
        octet = lambda i: (F.conv(F.substring(hexes, 2 * i + 1, 2), 16, 10).cast("int") % 223 + 1).cast("string")
        name = F.lit(None).cast("string")
        for (script, gender), ending in ENDINGS.items():
            parts = F.array(*map(F.lit, SYLLABLES[script].split()))
            spelled = F.transform(F.sequence(F.lit(1), F.lit(3 + attempt)), lambda i: F.element_at(
                parts, F.conv(F.substring(hexes, i, F.lit(1)), 16, 10).cast("int") + 1))
            name = F.when(kind.endswith(f"-{script}-{gender}"), F.concat(F.array_join(spelled, ""), F.lit(ending))).otherwise(name)
        return (F.when(kind == "email", F.concat(alike(F.substring_index(value, "@", 1)), F.lit("@"),
                                                 F.translate(F.right(hexes, F.lit(8)), "0123456789", "ghijklmnop"),
                                                 F.lit(".example.com")))
                .when(kind == "ip", F.concat_ws(".", *map(octet, range(4))))
                .when(kind.isin("phone", "code"), alike(value)).otherwise(name))

    return F.concat(kind, F.lit(":"), let(digest, drawn))


def surrogates(identities: DataFrame, key: str) -> DataFrame:
    """``identity`` and its ``surrogate``: all distinct, and none a value that the corpus holds."""
    waiting = known = stage(identities.select("identity").distinct(), "identities")
    given, attempt = None, 0
    while True:
        drawn = waiting.select("identity", _surrogate(F.col("identity"), key, attempt).alias("surrogate"))
        used = known.select(F.col("identity").alias("surrogate"))
        used = used if given is None else used.unionByName(given.select("surrogate"))
        free = (drawn.groupBy("surrogate").agg(F.min("identity").alias("identity"))
                .join(used, "surrogate", "left_anti").select("identity", "surrogate"))
        given = stage(free if given is None else given.unionByName(free), "surrogates")
        waiting = known.join(given, "identity", "left_anti")
        if waiting.isEmpty():
            return given
        attempt += 1


def _rejoined(between: Column, new: Column) -> Column:
    """The pieces of a text with ``new`` in the gaps between them."""
    return F.array_join(F.zip_with(between, new, lambda plain, value: F.concat(plain, F.coalesce(value, F.lit("")))), "")


def _name(surrogate: Column) -> Column:
    return F.initcap(F.substring_index(surrogate, ":", -1))


def _later_mentions(known: Column) -> Column:
    """A pattern for the parts of a document's names where they stand without a form of address; null without names."""
    names = F.filter(F.map_keys(known), lambda i: i.rlike("^(?:given|family)-"))
    spelled = F.array_join(F.array_distinct(F.transform(names, lambda i: F.substring_index(i, ":", -1))), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(r"(?<!\p{L})(?=\p{Lu})(?iu:"), spelled, F.lit(r")(?!\p{L}|['’-]\p{Lu})")))


def _renamed(plain: Column, pattern: Column, known: Column) -> Column:
    """Text between detections with the document's names replaced, as a family name where a word is both."""
    def surrogate(word: Column) -> Column:
        kinds = [("family-", "-n:"), ("given-", "-m:"), ("given-", "-f:"), ("given-", "-n:")]
        return _name(F.coalesce(*[F.try_element_at(known, F.concat(F.lit(kind), _script(word), F.lit(gender), F.lower(word)))
                                  for kind, gender in kinds], F.concat(F.lit(":"), word)))

    found = F.regexp_extract_all(plain, pattern, F.lit(0))
    return F.when(pattern.isNull(), plain).otherwise(_rejoined(F.split(plain, pattern), F.transform(found, surrogate)))


def _dressed(mention: Column, known: Column) -> Column:
    """The mention with its surrogate in place, written as the mention was."""
    def spelled(ids: Column) -> Column:
        value = lambda i: F.substring_index(F.element_at(known, F.element_at(ids, i)), ":", -1)
        start = F.struct(F.lit("").alias("out"), (F.length(value(1)) - F.length(
            F.regexp_replace(mention, "[^0-9A-Za-z]", ""))).alias("at"))  # what a surrogate lacks in front stays

        def step(a: Column, c: Column) -> Column:
            plain = F.substring(value(1), a["at"] + 1, F.lit(1))
            new = F.when(a["at"] < 0, c).when(c.rlike("[A-Z]"), F.upper(plain)).otherwise(plain)
            return F.when(c.rlike("[0-9A-Za-z]"), F.struct(F.concat(a["out"], new).alias("out"), (a["at"] + 1).alias("at"))
                          ).otherwise(F.struct(F.concat(a["out"], c).alias("out"), a["at"].alias("at")))

        kind = F.substring_index(F.element_at(ids, 1), ":", 1)
        names = _rejoined(F.split(_untitled(mention), NAME_PART), F.transform(ids, lambda i: _name(F.element_at(known, i))))
        return (F.when(kind.isin("email", "ip"), value(1))
                .when(kind.isin("phone", "code"), F.aggregate(F.split(mention, ""), start, step)["out"])
                .otherwise(F.concat(_title(mention), names)))

    return let(_identities(mention), spelled)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; ``n_chars``, where there is one, follows.

    Rows that share a ``doc_id`` are each treated by their own text.
    """
    mentions = _mentions(F.col("text"))
    clean = rows_where(docs, mentions, lambda found: F.size(found) == 0).select("row.*")
    private = stage(rows_where(docs, mentions, lambda found: F.size(found) > 0).withColumnRenamed("found", "mentions"),
                    "private-documents")
    held = stage(private.select(F.col("row.doc_id").alias("id"), F.explode(F.array_distinct(F.flatten(
        F.transform("mentions", _identities)))).alias("identity")).distinct(), "held-identities")
    known = (held.join(surrogates(held, key), "identity").groupBy("id")
             .agg(F.map_from_entries(F.collect_list(F.struct("identity", "surrogate"))).alias("known")))
    text = let(_later_mentions(F.col("known")), lambda pattern: _rejoined(
        F.transform(F.split("row.text", ANY), lambda plain: _renamed(plain, pattern, F.col("known"))),
        F.transform("mentions", lambda mention: _dressed(mention, F.col("known")))))
    new = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    replaced = (private.join(known, F.col("row.doc_id").eqNullSafe(F.col("id"))).select("row", text.alias("new"))
                .select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]))
    return clean.unionByName(replaced)


def surrogate_key(spark: SparkSession) -> str:
    """The secret key of the session's setting; without one a new random key, so that nobody can compute the surrogates."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def run_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark))
