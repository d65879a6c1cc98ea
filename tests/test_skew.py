"""A patient holding a third of all admissions: answers stay exact and the
patient's rows are spread over many time buckets."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.tables import make_tables
from wardstats.functions import epoch_micros
from wardstats.operators.intervals import DAY_MICROS
from wardstats.plans import analytics

HOT = 7


def admissions(n=600, seed=3):
    """Made-up admissions: patient 7 holds a third of them; some share admit times."""
    rnd = random.Random(seed)
    rows, start = [], dt.datetime(2150, 1, 1)
    for i in range(n):
        subject = HOT if i % 3 == 0 else 100 + i % 40
        admit = start + dt.timedelta(days=rnd.randrange(0, 3000), hours=rnd.choice([0, 0, 6]))
        disch = admit + dt.timedelta(hours=rnd.randrange(1, 400))
        rows.append({"subject_id": subject, "hadm_id": 1000 + i, "insurance": "X", "race": "Y",
                     "admittime": admit.strftime("%Y-%m-%d %H:%M:%S"),
                     "dischtime": disch.strftime("%Y-%m-%d %H:%M:%S")})
    return rows


def brute_next(rows):
    out = {}
    for r in rows:
        a = dt.datetime.fromisoformat(r["admittime"])
        later = [(dt.datetime.fromisoformat(o["admittime"]), o["hadm_id"]) for o in rows
                 if o["subject_id"] == r["subject_id"]
                 and dt.datetime.fromisoformat(o["admittime"]) > a]
        out[r["hadm_id"]] = min(later)[1] if later else None
    return out


def brute_episodes(rows):
    eps = set()
    by = {}
    for r in rows:
        by.setdefault(r["subject_id"], []).append(
            (dt.datetime.fromisoformat(r["admittime"]), r["hadm_id"],
             dt.datetime.fromisoformat(r["dischtime"])))
    for subject, items in by.items():
        items.sort()
        first, latest, count = items[0][1], items[0][2], 1
        begin = items[0][0]
        for admit, hadm, disch in items[1:]:
            if admit <= latest + dt.timedelta(hours=24):
                latest, count = max(latest, disch), count + 1
            else:
                eps.add((subject, begin, latest, count, first))
                begin, first, latest, count = admit, hadm, disch, 1
        eps.add((subject, begin, latest, count, first))
    return eps


def test_hot_patient_gives_exact_answers(spark):
    rows = admissions()
    t = make_tables(spark, admissions=rows)
    got = {r["hadm_id"]: r["next_hadm_id"]
           for r in analytics.readmissions_30d(t["admissions"]).collect()}
    assert got == brute_next(rows)
    eps = {(r["subject_id"], r["episode_start"], r["episode_end"], r["admissions"],
            r["first_hadm_id"]) for r in analytics.care_episodes(t["admissions"]).collect()}
    assert eps == brute_episodes(rows)


def test_hot_patient_rows_fall_into_many_buckets(spark):
    rows = admissions()
    spans = analytics.admission_spans(make_tables(spark, admissions=rows)["admissions"])
    buckets = (spans.filter(F.col("subject_id") == HOT)
                    .select(F.floor(epoch_micros("admittime") / F.lit(30 * DAY_MICROS)))
                    .distinct().count())
    assert buckets >= 50
