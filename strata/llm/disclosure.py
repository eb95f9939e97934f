"""Find personal data, and the terms around it that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern.  A
term can reveal such an entity even after the entity is masked, if the two
keep turning up together.  How much it reveals is the pointwise mutual
information of term and entity over the corpus, as a share of the entity's
own information:

    disclosure = log(p(term, entity) / (p(term) p(entity))) / -log p(entity)

It is 1 if every text with the term has the entity and near 0 for words in
common use.  Terms at or above a threshold are removed or generalised
wherever they stand in a text with the entity.  Copies of a text count as
one, so they prove nothing.

An entity in few texts meets every word of them by chance.  There the measure
is the term's own information as a share of the entity's, and only terms about
as rare as the entity are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_folder

# Runs start where a run of their characters starts or a match ended, and
# never give characters back, so that long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a kind cannot occur.
NEEDS = {"email": "@", "phone": "+"}
TERM = r"[\p{L}\p{N}]++"

#: Texts in which term and entity must occur together, unless the entity has fewer.
MIN_TEXTS = 3
#: Texts with copies are broadcast up to this number (16 MB).
MAX_BROADCAST_COPIES = 1_000_000
#: Disclosure from which a term is replaced by its kind, and from which it is removed.
GENERALISE_FROM, REMOVE_FROM = 0.5, 0.8

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def located(text: Column, pattern: str | Column, kind: str) -> Column:
    """All matches of ``pattern`` with their code point offsets.

    Splitting at the pattern gives the text between matches, whose lengths
    place each match.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPANS})").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value"))
    spans = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.when(F.size(values) > 0, spans).otherwise(F.expr(f"cast(array() as {SPANS})"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its right check digit."""
    places = F.sequence(F.lit(1), F.char_length(digits))

    def weighed(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(places, F.lit(0), lambda total, place: total + weighed(place)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is a possible value."""
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.char_length(_digits(value)).between(16, 19), passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.char_length(_digits(value)).between(8, 15)
    return F.lit(True)


def _checked(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def personal_spans(text: Column) -> Column:
    """The valid e-mail, IP, card and phone spans of a text, by kind, then start."""
    found = []
    for kind, pattern in PATTERNS.items():
        spans = F.filter(located(text, pattern, kind), _checked(kind))
        if kind in NEEDS:
            spans = F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(F.expr(f"cast(array() as {SPANS})"))
        found.append(spans)
    return F.concat(*found)


def by_start(spans: Column) -> Column:
    """The spans in the order of their start."""
    return F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))
    )


def _entities(ordered: Column) -> Column:
    """The distinct normalised values of the spans, each with its kind."""
    value = lambda s: F.when(s["kind"].isin("card", "phone"), _digits(s["value"])).otherwise(F.lower(s["value"]))
    return F.array_distinct(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], value(s))))


def _terms(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _saved(spark: SparkSession, table: DataFrame, purpose: str) -> DataFrame:
    folder = new_work_folder(spark, purpose)
    table.write.parquet(folder)
    return spark.read.parquet(folder)


def disclosing_terms(spark: SparkSession, texts: DataFrame, found: DataFrame) -> DataFrame:
    """(text_key, term, disclosure) of the terms that disclose an entity of their text.

    ``texts`` has ``text_key`` and ``content`` of all documents, ``found``
    also the ``entities`` of those with personal data.  Copies of a text
    weigh as much as one text together.
    """
    copies = _saved(spark, texts.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    if copies.count() <= MAX_BROADCAST_COPIES:
        copies = F.broadcast(copies)
    weighed = texts.join(copies, "text_key", "left").select("content", (1 / F.coalesce("copies", F.lit(1))).alias("weight"))
    spread = weighed.select("weight", F.explode(_terms(F.col("content"))).alias("term")).groupBy("term").agg(
        F.round(F.sum("weight")).alias("term_texts")
    )
    total = float(texts.agg(F.count_distinct("text_key")).first()[0])
    once = found.dropDuplicates(["text_key"])
    entities = once.select("text_key", F.explode("entities").alias("entity"))
    sizes = entities.groupBy("entity").agg(F.count("*").alias("entity_texts"))
    entities = entities.join(sizes, "entity")
    terms = once.select("text_key", F.explode(_terms(F.col("content"))).alias("term")).join(spread, "term")
    least = F.when(F.col("entity_texts") < MIN_TEXTS, REMOVE_FROM).otherwise(GENERALISE_FROM)
    # Term and entity share at most all texts of the entity, so a more common term cannot reach the threshold.
    within = F.log(total / F.col("term_texts")) >= least * F.log(total / F.col("entity_texts")) - 1e-9
    together = _saved(spark, terms.join(entities, "text_key").where(within), "terms-with-entities")
    shared = F.log(F.col("both") * total / (F.col("term_texts") * F.col("entity_texts")))
    own = F.log(total / F.col("entity_texts"))
    pairs = (
        together.groupBy("entity", "term", "entity_texts", "term_texts").agg(F.count("*").alias("both"))
        .withColumn("disclosure", F.when(own > 0, shared / own).otherwise(0.0))
        .where((F.col("disclosure") >= least) & ((F.col("both") >= MIN_TEXTS) | (F.col("entity_texts") < MIN_TEXTS)))
        .select("entity", "term", "disclosure")
    )
    return together.join(pairs, ["entity", "term"]).groupBy("text_key", "term").agg(F.max("disclosure").alias("disclosure"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, or nothing for removed terms."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when((span["start"] < state["at"]) | (span["kind"] == "removed"), "").otherwise(
            F.concat(F.lit("["), span["kind"], F.lit("]"))
        )
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_start(spans), start, add, rest)).otherwise(text)


def disclosures(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, ``row_key``, personal spans and disclosing terms.

    ``spans`` holds the personal data; ``terms`` the spans of terms with the
    kind "term" (generalise) or "removed".  NULL texts are empty.  Rows with
    equal id and text share a key and get equal results.  The personal spans
    are written once to the shared folder, since every verdict on a term
    needs those of all documents.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.sha2(F.concat_ws(":", F.col(id_column).cast("string"), text), 256)
    texts = documents.select(F.xxhash64(text).alias("text_key"), text.alias("content"))
    rows = documents.select(
        F.col(id_column).alias("id"), key.alias("row_key"), F.xxhash64(text).alias("text_key"), text.alias("content"), personal_spans(text).alias("spans")
    )
    personal = F.size("spans") > 0
    rows = _saved(
        spark,
        rows.select("id", "row_key", "text_key", "spans", F.when(personal, F.col("content")).alias("content"), F.when(personal, _entities(F.col("spans"))).alias("entities")),
        "personal-spans",
    )
    kind = F.when(F.col("disclosure") >= REMOVE_FROM, "removed").otherwise("term")
    disclosing = disclosing_terms(spark, texts, rows.where(personal)).groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("term", kind))).alias("kinds")
    )
    words = F.filter(
        F.array_distinct(F.regexp_extract_all("content", F.lit(TERM), F.lit(0))), lambda word: F.map_contains_key("kinds", F.lower(word))
    )
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    free = lambda term: ~F.exists("spans", lambda span: (span["start"] < term["end"]) & (term["start"] < span["end"]))
    named = lambda term: term.withField("kind", F.element_at("kinds", F.lower(term["value"])))
    found = rows.join(disclosing, "text_key", "left").withColumn("pattern", F.when(F.col("kinds").isNotNull(), pattern))
    terms = F.transform(F.filter(located(F.col("content"), F.col("pattern"), "term"), free), named)
    return found.select(
        F.col("id").alias(id_column), "row_key", "spans",
        F.when(F.col("pattern").isNotNull(), terms).otherwise(F.expr(f"cast(array() as {SPANS})")).alias("terms"),
    )


def sanitise_documents(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with personal data and disclosing terms masked in their text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.sha2(F.concat_ws(":", F.col(id_column).cast("string"), text), 256)
    found = disclosures(spark, documents, id_column, text_column).select(
        F.col("row_key").alias("masked_key"), F.concat("spans", "terms").alias("masked_spans")
    )
    touched = found.where(F.size("masked_spans") > 0).dropDuplicates(["masked_key"])
    joined = documents.join(touched, key == F.col("masked_key"), "left")
    clean = F.when(F.col("masked_spans").isNull(), F.col(text_column)).otherwise(sanitised(text, F.col("masked_spans")))
    return joined.withColumn(text_column, clean).select(*documents.columns)
