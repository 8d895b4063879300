"""Text operators: word counts, stop words, lemmas, keyword tagging.

Word lists and keyword dictionaries are tables of any size.  Once one is known
to be small, it becomes a hash table inside the expression (:func:`in_row`): words are
looked up where they stand, and texts never leave their task.  A larger table
is first cut down to the words that occur in the texts; if it is still too large, it is joined to
the distinct words of each text (:func:`look_up`).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that make up words: letters of any script, their marks, digits, underscore.
WORD = r"\p{L}\p{M}\p{Nd}_"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- word count ----------------------------------------------------------------

def word_count(df: DataFrame, text: str | Column, keep: str = "A-Za-z0-9", name: str = "word",
               count_name: str = "n", drop_empty: bool = False) -> DataFrame:
    """Frequencies of words made by splitting at every single space and
    deleting every character outside ``keep`` from each token.

    Runs of spaces and empty lines give empty words, which are counted too
    unless ``drop_empty``; case matters.
    """
    tokens = df.select(F.explode(F.split(_c(text), " ", -1)).alias("t"))
    words = tokens.select(F.regexp_replace("t", f"[^{keep}]", "").alias(name))
    if drop_empty:
        words = words.where(F.col(name) != "")
    return words.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))


# --- look-ups ------------------------------------------------------------------

IN_ROW = 100_000  # table rows that a hash table inside an expression may hold, about 10 MB


def in_row(table: DataFrame) -> Callable[[Column], Column] | None:
    """Function from a word to the array of its distinct rows in ``table(word, ...)``, or None if there are more than ``IN_ROW``.

    Spark reads the rows from one constant when it plans the query: an array of buckets by the word's hash.  Most buckets are
    null, so a word without rows usually costs a hash and no more; its result is null or empty.
    """
    rows = table.select(F.xxhash64("word").alias("hash"), F.struct("*").alias("row")).limit(IN_ROW + 1).collect()
    if len(rows) > IN_ROW:
        return None
    buckets: list[list[dict] | None] = [None] * (4 << len(rows).bit_length())
    for hashed, row in rows:
        at = hashed & len(buckets) - 1
        entry, others = row.asDict(recursive=True), buckets[at] or []
        buckets[at] = others if entry in others else [*others, entry]
    constant = F.from_json(F.lit(json.dumps(buckets)), T.ArrayType(T.ArrayType(table.schema)))

    def entries(word: Column) -> Column:
        bucket = F.get(constant, F.xxhash64(word).bitwiseAND(len(buckets) - 1).cast("int"))
        return F.filter(bucket, lambda e: e["word"] == word)

    return entries


def occurring(table: DataFrame, df: DataFrame, words: Column) -> DataFrame:
    """Rows of ``table`` whose ``word`` is anywhere among ``words``; only distinct words travel."""
    return table.join(df.select(F.explode(words).alias("word")).distinct(), "word", "left_semi")


def look_up(df: DataFrame, words: Column, table: DataFrame, gathered: Column, name: str) -> DataFrame:
    """Add ``name``: the aggregate ``gathered`` over the rows of ``table`` whose ``word`` is among ``words``.

    It is null when there is none.  This is the way for tables too large for :func:`in_row`.  Rows are told apart by a digest
    of their words, and rows with equal words share one result.
    """
    own = F.array_distinct(words)
    # Neither key nor explode_outer can drop rows, so Spark adds no filters that clean each text again.
    keyed = df.withColumn("_key", F.coalesce(F.md5(F.array_join(own, " ")), F.lit("")))
    texts = keyed.select("_key", own.alias("_words")).distinct()
    found = (texts.select("_key", F.explode_outer("_words").alias("word")).join(table, "word")
             .groupBy("_key").agg(gathered.alias(name)))
    return keyed.join(found, "_key", "left").drop("_key")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once for a row however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


# --- stop words and lemmas --------------------------------------------------------

def tokens(text: str | Column) -> Column:
    """Single-space tokens of cleaned text; empty text gives no tokens."""
    t = _c(text)
    return F.when(t.isNull(), F.lit(None)).when(t == "", F.array().cast("array<string>")) \
        .otherwise(F.split(t, " ", -1))


def remove_and_replace(df: DataFrame, text: str, stop_words: DataFrame, lemmas: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the tokens of ``text`` without stop words, each replaced by its lemma if it has one.

    Order and repeats stay; tokens are joined by single spaces; null text gives null.
    A stop word goes even if it has a lemma, and of several lemmas the smallest counts.
    """
    words = tokens(text)
    forms = stop_words.select("word", F.array().cast("array<string>").alias("becomes")).unionByName(
        lemmas.select(F.col("form").alias("word"), F.array("lemma").alias("becomes")))
    forms = forms.where("word is not null")
    entries = in_row(forms) or in_row(occurring(forms, df, words))
    if entries:
        kept = F.transform(words, lambda t: F.coalesce(F.array_min(F.transform(entries(t), lambda e: e["becomes"])), F.array(t)))
        return df.withColumn(name, F.array_join(F.flatten(kept), " "))
    found = look_up(df, words, forms.groupBy("word").agg(F.min("becomes").alias("becomes")), F.map_from_entries(F.collect_set(F.struct("word", "becomes"))), "_forms")
    kept = F.transform(words, lambda t: F.coalesce(F.try_element_at("_forms", t), F.array(t)))
    return found.withColumn(name, F.array_join(F.flatten(kept), " ")).drop("_forms")


# --- keyword tagging ---------------------------------------------------------------

EDGE = "\u0001"


def edged(text: str | Column) -> Column:
    """The lower-cased text with ``EDGE`` on both sides of each run of word characters; null counts as empty.

    A keyword stands in a text as a whole word or phrase just where its edged form is part of the text's, so ``c++``
    occurs in ``c++ dev`` and ``java`` not in ``javascript``.
    """
    plain = F.replace(F.lower(F.coalesce(_c(text), F.lit(""))), F.lit(EDGE), F.lit("\u0002"))
    return F.regexp_replace(plain, f"[{WORD}]+", f"{EDGE}$0{EDGE}")


def edged_words(text: Column) -> Column:
    """Distinct words of an :func:`edged` text, with the signs between them and ``''``."""
    return F.array_union(F.array(F.lit("")), F.split(text, EDGE, -1))


def keyword_index(keyword_lists: DataFrame) -> DataFrame:
    """Keywords by the ``word`` that a text must have for them to occur: the longest, or ``''`` if there are signs alone.

    ``phrase`` is the keyword's edged form.
    """
    keyword = F.lower("keyword")
    words = F.split(keyword, f"[^{WORD}]+", -1)
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    return keyword_lists.where("keyword is not null").select(
        longest["word"].alias("word"), "dictionary", "label", "priority", keyword.alias("keyword"),
        edged("keyword").alias("phrase"))


def with_keywords(df: DataFrame, searches: dict[str | tuple[str, str], Sequence[str]], keyword_lists: DataFrame, name: str = "keywords",
                  joined: Callable[[Column, Column], Column] = lambda a, b: F.concat(a, F.lit(" "), b)) -> DataFrame:
    """Add the array ``name`` of all keywords that occur, in any case, as whole words or phrases.

    ``searches`` says which dictionaries are looked for in which text column, or in two columns as one text.  ``joined``
    puts these together and may only change white space.  However many searches need a column, its words are looked up once.
    Elements have ``dictionary``, ``label``, ``priority`` and ``keyword`` (lower case).
    """
    def keyword(entry: Column) -> Column:
        return F.struct(*[entry[c].alias(c) for c in ("dictionary", "label", "priority", "keyword")])

    def standing(own: Column, candidates: Column) -> Column:
        """Those of the keywords that stand in the text as a whole; a single word looked up in the row surely does."""
        sure = (lambda e: e["word"] == e["keyword"]) if entries else (lambda e: F.lit(False))
        return F.transform(F.filter(candidates, lambda e: sure(e) | F.contains(own, e["phrase"])), keyword)

    parts = {text: [text] if isinstance(text, str) else list(text) for text in searches}
    columns = list(dict.fromkeys(c for own in parts.values() for c in own))
    index = keyword_index(keyword_lists.where(F.col("dictionary").isin([d for own in searches.values() for d in own])))
    words = F.flatten(F.array(*[edged_words(edged(c)) for c in columns]))
    entries, held = in_row(index) or in_row(occurring(index, df, words)), "_candidates"
    if not entries:
        df = look_up(df, words, index, F.collect_set(F.struct(*index.columns)), held)

    def looked_up(own: Column) -> Column:
        return F.flatten(F.filter(F.transform(edged_words(own), entries), lambda rows: F.size(rows) > 0))

    def found(row: Column) -> Column:
        """Keywords of all searches, from the edged columns and what their words may stand for."""
        def search(text: str | tuple[str, str], dictionaries: Sequence[str]) -> Column:
            at = [columns.index(c) for c in parts[text]]
            known = F.concat(*[row["known"][k] for k in at]) if entries else F.coalesce(held, F.array())
            own = [row["texts"][k] for k in at]
            return once(own[0] if len(own) == 1 else joined(*own),
                        lambda whole: standing(whole, F.filter(known, lambda e: e["dictionary"].isin(list(dictionaries)))))

        return F.concat(*[search(*each) for each in searches.items()])

    def with_known(texts: Column) -> Column:
        return F.struct(texts.alias("texts"), *([F.transform(texts, looked_up).alias("known")] if entries else []))

    hits = once(F.array(*map(edged, columns)), lambda texts: once(with_known(texts), found))
    return df.withColumn(name, F.array_distinct(hits)).drop(held)


def labels_of(dictionary: str, keywords: str = "keywords") -> Column:
    """Sorted distinct labels of the dictionary's keywords in a :func:`with_keywords` column."""
    own = F.filter(keywords, lambda k: k["dictionary"] == dictionary)
    return F.array_sort(F.array_distinct(own["label"]))


def best_label(dictionary: str, keywords: str = "keywords", default: str = "other") -> Column:
    """The label with most keywords in a :func:`with_keywords` column.

    Ties go to the smallest priority, then to the smallest label; without keywords it is ``default``.
    """
    own = F.filter(keywords, lambda k: k["dictionary"] == dictionary)

    def rank(label: Column) -> Column:
        hits = F.filter(own, lambda k: k["label"] == label)
        return F.struct((-F.size(hits)).alias("n"), F.array_min(hits["priority"]).alias("priority"), label.alias("label"))

    return F.coalesce(F.array_min(F.transform(F.array_distinct(own["label"]), rank))["label"], F.lit(default))


def first_present(labels: str | Column, order: Sequence[str]) -> Column:
    """First label of ``order`` found in the list column; null when none."""
    col = _c(labels)
    return F.coalesce(*[F.when(F.array_contains(col, o), F.lit(o)) for o in order])
