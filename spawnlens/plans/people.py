"""Observers as people: names that are probably one person's, and survey visits that can be published without names."""

from __future__ import annotations

import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spawnlens.functions import phrases
from spawnlens.operators import cleaning, linking

COMMENTS = ["strComments", "strViewingConditionsComments"]
#: Keys of comments that a task gathers before it sends them on.
KEYS_SENT = 100_000


def typed_names(observers: DataFrame) -> DataFrame:
    """Observer rows with a full name, cleaned as in the roster."""
    parts = ["strFirstName", "strLastName"]
    return cleaning.full_name(cleaning.strip_guid_braces(cleaning.strip_whitespace(observers, parts))).where("strFullName IS NOT NULL")


def observer_people(observers: DataFrame) -> DataFrame:
    """Every name as typed, how often, and the person: the most frequent of the names that small typing errors connect to it."""
    names = typed_names(observers).groupBy("strFullName").agg(F.count("*").alias("entries")).withColumn("typed", F.lower("strFullName")).checkpoint()
    groups = linking.linked_groups(linking.one_edit_links(names, "typed"))
    names = names.join(groups, F.col("typed") == F.col("member"), "left").withColumn("grp", F.coalesce("grp", "typed"))
    people = names.groupBy("grp").agg(F.min(F.struct(-F.col("entries"), "strFullName"))["strFullName"].alias("person"))
    return names.join(people, "grp").select("strFullName", "entries", "person")


def comments_with_names(surveys: DataFrame, names: DataFrame) -> DataFrame:
    """Visits whose comments may hold one of `names` (strFullName), with those names in folded form: _visit, _names."""

    def name_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded = [phrases.fold(name) for name in batch.column(0).to_pylist()]
            columns = list(zip(*map(phrases.phrase_key, folded))) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(folded, pa.string()), *(pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int32(), pa.int32())))], ["name", "key", "words", "length"])

    keyed = names.select("strFullName").mapInArrow(name_keys, "name string, key string, words int, length int").distinct().checkpoint()
    shapes = keyed.select("words", "length").distinct().collect()
    sizes, lengths = sorted({s.words for s in shapes} - {0}), sorted({s.length for s in shapes} - {0})

    def comment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits, found = [], []
            for visit, *texts in zip(*(column.to_pylist() for column in batch.columns)):
                keys = set().union(*(phrases.text_keys(phrases.fold(text), sizes, lengths) for text in texts if text))
                visits += [visit] * len(keys)
                found += keys
                if len(found) >= KEYS_SENT:
                    yield pa.RecordBatch.from_arrays([pa.array(visits, pa.string()), pa.array(found, pa.string())], ["_visit", "key"])
                    visits, found = [], []
            yield pa.RecordBatch.from_arrays([pa.array(visits, pa.string()), pa.array(found, pa.string())], ["_visit", "key"])

    held = surveys.select("globalid", *COMMENTS).mapInArrow(comment_keys, "_visit string, key string")
    return held.join(keyed.select("key", "name"), "key").groupBy("_visit").agg(F.collect_set("name").alias("_names"))


def public_survey_release(surveys: DataFrame, observers: DataFrame, secret: str) -> DataFrame:
    """All visits with codes for their observers, and comments in which every observer's name is blanked out.

    A code is a keyed digest of the name: the same on all visits, and of no use for checking a guessed name without the
    secret. The secret is neither in the result nor in the query plan.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    key = secret.encode()

    @F.arrow_udf("string")
    def code(names: pa.Array) -> pa.Array:
        return pa.array([hmac.new(key, name.encode(), "sha256").hexdigest() for name in names.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def without_names(texts: pa.Array, names: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), names.to_pylist())
        return pa.array([phrases.blank(text, found) if text and found else text for text, found in pairs], pa.string())

    written = typed_names(observers).where("strFirstName != '' AND strLastName != ''").select("parentglobalid", "strFullName").distinct()
    crews = written.select(F.col("parentglobalid").alias("_of"), code("strFullName").alias("code")).groupBy("_of").agg(
        F.sort_array(F.collect_set("code")).alias("observers"))
    held = comments_with_names(surveys, written.select("strFullName").distinct())
    visits = surveys.join(crews, F.col("globalid") == F.col("_of"), "left").join(held, F.col("globalid") == F.col("_visit"), "left")
    return visits.select(
        "globalid", "strStream", "dtmDate", F.coalesce("observers", F.array().cast("array<string>")).alias("observers"),
        *(without_names(comment, "_names").alias(comment) for comment in COMMENTS))
