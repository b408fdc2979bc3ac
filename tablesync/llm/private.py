"""Personal data in text: fixed forms, and more of it learned from their contexts.

E-mail and IP addresses, card and phone numbers have forms that patterns describe.
They are the seeds. The two words before a seed are a context, and a context that
seeds follow often enough is a sign of its own. Contexts and what follows them make
a graph: contexts are scored by the identifiers that they introduce, and identifiers
by their contexts, in turns. What then follows a trusted context counts as personal
data in any form, such as a phone number without a country code.

All of it is built-in column expressions. A text is known by a 128-bit hash, so that
copies are looked at once and only short rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.sizes import counted_side
from tablesync.session import cut_lineage

#: The form of each kind of seed, in the order in which results list them. Runs are
#: entered at their start only and never given back, so long texts take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Any word with a digit or an at sign, without the marks that may end it.
_WORD = r"(?<!\S)[^\s0-9@]*+[0-9@](?:\S*[^\s.,;:!?)\]])?"
_KEY = ["h1", "h2"]
_MATCH = "array<struct<kind:string,i:int,skipped:int,size:int,value:string,before:string>>"
_REACH = 100  # characters before a match that are searched for its context


def _fits(kind: Column, value: Column) -> Column:
    """Whether a match of the kind's form is one: parts of an address up to 255, digits of a card or phone number."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    small = F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    card = F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.when(kind == "ip", small).when(kind == "card", card).when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True)


def _matches(kind: str, form: str) -> Column:
    """Array of the form's matches: kind, number, characters before it since the last one, length, value, and the words before."""
    pairs = F.arrays_zip(F.regexp_extract_all("text", F.lit(form), F.lit(0)).alias("value"), F.split("text", form).alias("gap"))
    match = lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(p["gap"]).alias("skipped"), F.length(p["value"]).alias("size"),
        F.lower(p["value"]).alias("value"), F.lower(F.right(p["gap"], F.lit(_REACH))).alias("before"),
    )
    found = F.filter(F.transform(pairs, match), lambda m: m["value"].isNotNull())
    # Most texts have no at sign or digit, and need no search.
    hint = F.contains("text", F.lit("@")) if kind == "email" else F.col("text").rlike("[0-9@]")
    return F.coalesce(F.when(hint, found), F.array().cast(_MATCH))


def _places(texts: DataFrame) -> DataFrame:
    """(h1, h2, kind, start, end, value, context, n) of seeds and of other words with digits that touch none.

    Those words have kind ``word``; context is a hash of the two words before, NULL if
    there are none; n counts the rows that have the text.
    """
    found = texts.select(*_KEY, F.explode(F.concat(*(_matches(k, f) for k, f in {**FORMS, "word": _WORD}.items()))).alias("m"))
    once = found.groupBy(*_KEY, "m").agg(F.count("*").alias("n")).select(*_KEY, "m.*", "n").repartition(*_KEY)
    upto = Window.partitionBy(*_KEY, "kind").orderBy("i")
    ends = once.withColumn("end", F.sum(F.col("skipped") + F.col("size")).over(upto)).withColumn("start", F.col("end") - F.col("size"))
    seed = F.col("kind") != "word"
    real = ends.where(_fits(F.col("kind"), F.col("value"))).withColumn("seed", seed)
    order = [F.col("start"), ~F.col("seed")]
    earlier = Window.partitionBy(*_KEY).orderBy(*order)
    later = Window.partitionBy(*_KEY).orderBy(*(c.desc() for c in order))
    covered = F.coalesce(F.max(F.when(F.col("seed"), F.col("end"))).over(earlier) > F.col("start"), F.lit(False))
    cut = F.coalesce(F.min(F.when(F.col("seed"), F.col("start"))).over(later) < F.col("end"), F.lit(False))
    apart = real.withColumn("touches", covered | cut).where("seed or not touches")
    words = F.split("before", r"\s+")
    behind = lambda k: F.try_element_at(words, F.lit(-k))
    context = F.when((behind(1) == "") & (behind(3) != ""), F.xxhash64(behind(3), behind(2)))
    return apart.select(*_KEY, "kind", "start", "end", "value", context.alias("context"), "n")


def _totals(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """(context, held, total): how often each of the (context, held) rows stands in ``texts``, whatever follows."""
    words = texts.select(F.split(F.lower("text"), r"\s+").alias("words"))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.xxhash64(a, b))
    found = words.select(F.explode(pairs).alias("context")).join(counted_side(contexts), "context")
    return found.groupBy("context").agg(F.max("held").alias("held"), F.count("*").alias("total"))


def learn_identifiers(texts: DataFrame, places: DataFrame, least_values: int, confidence: float, rounds: int) -> DataFrame:
    """(value, kind) of words that stand behind trusted contexts, from the graph of contexts and values.

    A context is trusted for a kind if at least ``least_values`` different values of
    that kind follow it, and they make up ``confidence`` of all that follows it. A
    value is as sure as its best context; a seed is certain. Each round lets values
    found before support further contexts, until no more are found or ``rounds`` are over.

    Common phrases cannot be trusted, and the texts that have seeds suffice to see
    that. Only the other contexts are counted in all texts.
    """
    edges = cut_lineage(places.where("context is not null").groupBy("context", "value", "kind").agg(F.sum("n").alias("n")))
    seeds = edges.where("kind <> 'word'").withColumn("sure", F.lit(1.0))
    words = edges.where("kind = 'word'").drop("kind")
    with_seeds = texts.join(counted_side(places.where("kind <> 'word'").select(*_KEY).distinct()), _KEY, "left_semi")
    found, known = words.select("value", F.lit("").alias("kind"), F.lit(0.0).alias("sure")).limit(0), 0
    for _ in range(rounds):
        sure = seeds.unionByName(words.join(found, "value").select(seeds.columns))
        held = sure.groupBy("context", "kind").agg(F.sum(F.col("sure") * F.col("n")).alias("held"), F.count("*").alias("values"))
        held = cut_lineage(held.where(F.col("values") >= least_values))
        contexts = held.groupBy("context").agg(F.max("held").alias("held"))
        hopeless = _totals(with_seeds, contexts).where(F.col("held") < confidence * F.col("total"))
        totals = _totals(texts, contexts.join(hopeless, "context", "left_anti")).select("context", "total")
        score = F.least(F.col("held") / F.col("total"), F.lit(1.0))
        trusted = held.join(totals, "context").select("context", "kind", score.alias("score")).where(F.col("score") >= confidence)
        best = words.join(counted_side(trusted), "context").groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
        found = counted_side(best.select("value", "best.kind", F.col("best.score").alias("sure")))
        before, known = known, found.count()
        if known == before:
            break
    return found.select("value", "kind")


def find_private(
    docs: DataFrame,
    least_values: int = 3,
    confidence: float = 0.5,
    rounds: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, spans) of every row: where personal data stands in its whole text.

    spans is an array of (place, start, end, kind, seed): place is the kind's place in
    ``FORMS``, start and end count characters, end exclusive; seed is true for the
    fixed forms and false for what contexts gave away. The array is sorted by kind and
    start, and empty for a NULL or empty text or one without personal data. Repeated
    rows and ids each get their row; other columns are not looked at.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keys = [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")]
    texts = docs.select(*keys, text.alias("text"))
    places = cut_lineage(_places(texts))
    learned = learn_identifiers(texts, places, least_values, confidence, rounds)
    more = places.where("kind = 'word'").drop("kind").join(learned, "value").withColumn("seed", F.lit(False))
    spans = places.where("kind <> 'word'").withColumn("seed", F.lit(True)).unionByName(more)
    place = F.array_position(F.array(*map(F.lit, FORMS)), F.col("kind"))
    listed = spans.groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), "start", "end", "kind", "seed"))).alias("spans"))
    kind = listed.schema["spans"].dataType
    return (
        docs.select(F.col(id_column), *keys)
        .join(counted_side(listed), _KEY, "left")
        .select(id_column, F.coalesce("spans", F.array().cast(kind)).alias("spans"))
    )
