"""Names of one person, and visits released without names. All observers and comments here are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from spawnlens.functions import phrases
from spawnlens.operators import linking
from spawnlens.plans import people, runs

OBSERVERS = "strFirstName string, strLastName string, parentglobalid string"
VISITS = "globalid string, strStream string, dtmDate timestamp_ntz, strComments string, strViewingConditionsComments string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    return any(a[:i] == b[:i] and b[i + 1 :] in (a[i:], a[i + 1 :]) for i in range(len(b)))


def test_links_connect_what_single_edits_connect(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abé😀", k=rng.randint(0, 7))) for _ in range(90)})
    group = {w: w for w in words}
    for _ in words:
        for a in words:
            group[a] = min([group[a], *(group[b] for b in words if one_edit(a, b))])
    found = linking.linked_groups(linking.one_edit_links(spark.createDataFrame([(w,) for w in words], "w string"), "w"))
    linked = {r.member: r.grp for r in found.collect()}
    assert {w: linked.get(w, w) for w in words} == group
    assert len(set(group.values())) > 3


def test_a_person_has_the_most_frequent_of_chained_names(spark):
    typed = [("Ana ", "Lund")] * 2 + [("Anna", "Lund"), ("ANNA", "Lund"), ("Anna", "Lunde"), ("{Anna}", "Lunde"), ("Bo", "Ek"), ("Bo", None), ("Li", "Ek")]
    found = people.observer_people(spark.createDataFrame([(*t, "v") for t in typed], OBSERVERS)).collect()
    assert {(r.strFullName, r.entries, r.person) for r in found} == {
        ("Ana Lund", 2, "Ana Lund"), ("Anna Lund", 1, "Ana Lund"), ("ANNA Lund", 1, "Ana Lund"), ("Anna Lunde", 2, "Ana Lund"), ("Bo Ek", 1, "Bo Ek"), ("Li Ek", 1, "Li Ek")}


def test_no_observers(spark):
    none = spark.createDataFrame([], OBSERVERS)
    assert people.observer_people(none).count() == 0
    visits = spark.createDataFrame([("v", None, None, "Ana Lund", None)], VISITS)
    assert [tuple(r) for r in people.public_survey_release(visits, none, "s").collect()] == [("v", None, None, [], "Ana Lund", None)]


@pytest.mark.parametrize("text, shown", [
    ("With ana LUND, then left", "With ********, then left"),
    ("Ana Lundgren and Diana Lund, Ana  Lund, Ana Lund2", "Ana Lundgren and Diana Lund, Ana  Lund, Ana Lund2"),
    ("_Ana Lund_Ek", "_***********"),
    ("Ana Lund Ek", "***********"),
    ("ÅSA O'NEIL½", "**********½"),
    ("İ Åsa O'Neil", "İ **********"),
    ("saw ? ?? ?!", "saw *******"),
    ("saw ? ?x", "saw ? ?x"),
    ("", ""),
])
def test_names_in_comments(spark, text, shown):
    """Overlapping names go as a whole, parts of longer words stay, and a name may consist of marks only."""
    known = [phrases.fold(n) for n in ("Ana Lund", "Lund Ek", "Lund_Ek", "Åsa O'Neil", "? ?", "? ?!")]
    keys = [phrases.phrase_key(n) for n in known]
    assert phrases.blank(text, known) == shown
    held = phrases.text_keys(phrases.fold(text), sorted({k[1] for k in keys} - {0}), sorted({k[2] for k in keys} - {0}))
    assert phrases.blank(text, [n for n, k in zip(known, keys) if k[0] in held]) == shown


def test_release(spark):
    day = dt.datetime(2024, 10, 1)
    observers = spark.createDataFrame(
        [("Ana", "Lund", "{a}"), (" Ana", "Lund", "a"), ("Bo", "Ek", "a"), ("Ana", "Lund", "b"), ("ana", "Lund", "c"), ("Bo", " ", "b"), (None, "Ek", "b")], OBSERVERS)
    visits = spark.createDataFrame(
        [("a", "Mill Creek", day, "Bo Ek fell", None), ("b", None, None, "met bo ek", "Ana Lund's lamp"), ("c", "Mill Creek", day, "", "clear"), ("d", None, day, None, "Bo")], VISITS)
    release = {r.globalid: r for r in people.public_survey_release(visits, observers, "made up").collect()}
    assert [len(release[v].observers) for v in "abcd"] == [2, 1, 1, 0]
    assert release["b"].observers[0] in release["a"].observers and release["c"].observers != release["b"].observers
    assert release["a"].observers == sorted(release["a"].observers)
    assert [tuple(release[v])[4:] for v in "abcd"] == [("***** fell", None), ("met *****", "********'s lamp"), ("", "clear"), (None, "Bo")]
    other = {r.globalid: r for r in people.public_survey_release(visits, observers, "another").collect()}
    assert other["b"].observers != release["b"].observers
    plan = people.public_survey_release(visits, observers, "made up")._jdf.queryExecution().toString()
    assert "made up" not in plan
    with pytest.raises(ValueError):
        people.public_survey_release(visits, observers, "")


def test_release_of_the_given_tables(spark, data_dir):
    """The crew signs each comment here; every visit is in the release, and no observer's name is."""
    surveys, observers = (spark.read.parquet(f"{data_dir}/odd/{t}.parquet") for t in ("survey_visits", "survey_observers"))
    signing = people.typed_names(observers).groupBy("parentglobalid").agg(F.concat_ws(" & ", F.collect_list("strFullName")).alias("crew"))
    signed = surveys.join(signing, F.col("globalid") == F.col("parentglobalid"), "left").withColumn("strComments", F.concat_ws(": ", F.upper("crew"), "strComments"))
    release = people.public_survey_release(signed, observers, "made up").collect()
    assert len(release) == surveys.count()
    names = [phrases.fold(r.strFullName) for r in people.typed_names(observers).collect()]
    texts = {text for r in release for text in r[4:] if text}
    assert all(phrases.blank(text, names) == text for text in texts)
    assert sum("*" in text for text in texts) > 100


def test_release_is_written(spark, data_dir, scratch):
    release = runs.public_survey_release(spark, f"{data_dir}/sf0.001", "made up", f"{scratch}/release")
    assert release.count() == spark.read.parquet(f"{scratch}/release").count() > 0
