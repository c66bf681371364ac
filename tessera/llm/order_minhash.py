"""Order MinHash fingerprints, whose likeness follows edit distance rather than shared words alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.order import ordered_blocks

POSITION_BITS = 24


def _above_position(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS)


def _position(packed: Column) -> Column:
    return packed.bitwiseAND((1 << POSITION_BITS) - 1)


def with_fingerprint(texts: DataFrame, text_col: str, name: str, tuples: int = 64) -> DataFrame:
    """Adds the column ``name``: an array of up to ``tuples`` (a power of two, at most 64) short strings.

    A text's k-mers are its pairs of successive words, each numbered by how often it has occurred so
    far. Two minimal ones are selected for every tuple, put in the order of the text and hashed
    together: moving words around changes the tuple even if the same words stay.

    Everything happens inside the row, so no word is ever shuffled. Null texts and texts without words
    have an empty fingerprint; a text of one word has one k-mer.
    """
    items = F.col(name)
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def kmer(word: Column, i: Column) -> Column:
        place = F.least(i, F.lit((1 << POSITION_BITS) - 1)).cast("long")
        return F.shiftleft(F.shiftright(F.xxhash64(word, F.get(items, i + 1)), POSITION_BITS), POSITION_BITS).bitwiseOR(place)

    def numbered(x: Column, i: Column) -> Column:
        # Equal k-mers are neighbours now. Only for repeated ones, halving steps find where their run begins.
        steps = F.array(*[F.lit(1 << n) for n in range(30, -1, -1)])
        before = F.aggregate(steps, F.lit(-1), lambda at, step: F.when(
            (at < i - step) & (_above_position(F.get(items, at + step)) < _above_position(x)), at + step).otherwise(at))
        repeated = (i > 0) & (_above_position(F.get(items, i - 1)) == _above_position(x))
        hashed = F.xxhash64(_above_position(x), F.when(repeated, i - before - 1).otherwise(0))
        # From the top: the slot, the value that is to be least, the place in the text.
        return F.shiftleft(F.shiftrightunsigned(hashed, POSITION_BITS + 1), POSITION_BITS).bitwiseOR(_position(x))

    slot = lambda x: F.shiftright(x, 63 - tuples.bit_length())

    def signature(x: Column, i: Column) -> Column:
        """Of the two slots of a tuple, the first one that is filled speaks for both."""
        number = F.shiftright(slot(x), 1)
        after = F.get(items, i + 1)
        alone = F.xxhash64(_above_position(x), F.lit(3))
        both = F.when(_position(x) <= _position(after), F.xxhash64(_above_position(x), _above_position(after))).otherwise(
            F.xxhash64(_above_position(after), _above_position(x), F.lit(2)))
        hashed = F.when(F.shiftright(slot(after), 1) == number, both).otherwise(alone)
        spoken_for = (i > 0) & (F.shiftright(slot(F.get(items, i - 1)), 1) == number)
        return F.when(~spoken_for, F.concat(F.lpad(F.hex(number), 2, "0"), F.lpad(F.hex(F.pmod(hashed, F.lit(1 << 16))), 4, "0")))

    return (
        texts.withColumn(name, words)
        .withColumn(name, F.sort_array(F.transform(items, kmer)))
        .withColumn(name, F.sort_array(F.transform(items, numbered)))
        .withColumn(name, F.filter(items, lambda x, i: (i == 0) | (slot(F.get(items, i - 1)) != slot(x))))
        .withColumn(name, F.array_compact(F.transform(items, signature)))
    )


def likeness(one: Column, other: Column) -> Column:
    """Share of tuples that two fingerprints have in common, from 0 to 1; two empty ones are alike."""
    most = F.greatest(F.size(one), F.size(other))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / most)


def followers(ids: DataFrame) -> DataFrame:
    """``(id, next_id)`` with the next smaller id, and the largest one after the smallest. Ids are distinct."""
    rows = ordered_blocks(ids, "id")
    tops = rows.groupBy("block").agg(F.max("id").alias("top"))  # one row per block
    largest = F.lit(tops.agg(F.max("top")).first()[0])
    below = tops.select("block", F.lag("top").over(Window.orderBy("block")).alias("below"))
    within = Window.partitionBy("block").orderBy("id")
    return rows.join(below, "block").select(*ids.columns, F.coalesce(F.lag("id").over(within), "below", largest).alias("next_id"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tuples: int = 64) -> DataFrame:
    """Fingerprints of all documents and of edited versions of them, to calibrate thresholds of likeness.

    The edited text has its last third replaced by as much of the start of the next document, which is
    the one with the next smaller id (after the smallest: the largest). One row per document: its id,
    ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Null texts count as empty. Ids should be unique: of rows with equal ids, each keeps its own row, and the
    least beginning among them serves the document before. Rows without an id are left out. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).where("id is not null")
    order = followers(docs.groupBy("id").agg(F.max(F.length("text")).alias("n")))
    marked = with_fingerprint(docs, "text", "fingerprint", tuples)
    heads = (
        marked.join(order.select(F.col("next_id").alias("id"), F.col("id").alias("before"), F.floor(F.col("n") / 3).cast("int").alias("wanted")), "id")
        .groupBy(F.col("before").alias("id")).agg(F.min(F.struct(F.expr("left(text, wanted)").alias("head"), "fingerprint")).alias("next"))
    )
    replaced = F.expr("cast(floor(length(text) / 3) as int)")
    edited = F.concat(F.left("text", F.length("text") - replaced), F.left("next.head", replaced))
    both = marked.join(heads, "id").select(
        "id", F.length("text").cast("long").alias("n_chars"), "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"), edited.alias("edited"))
    return with_fingerprint(both, "edited", "edited_fingerprint", tuples).select(
        F.col("id").alias(id_col), "n_chars", "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
