"""Chances of a positive virus test. All patients and values are made up for the test."""

import datetime as dt
import math
import random

from lablake.plans import predictions

SCHEMA = "ID_PACIENTE string, dia date, positivo boolean, IC_SEXO string, VL_IDADE double, marcadores map<string,double>"
DAY = dt.date(2021, 3, 1)


def _panel(spark, patients, positive_share, marker):
    draw = random.Random(5)
    rows = []
    for i in range(patients):
        positive = draw.random() < positive_share
        markers = {"PCR": marker(draw, positive), "Sodio": draw.gauss(140, 5)}
        markers |= {"Ferritina": draw.expovariate(0.01)} if draw.random() < 0.3 else {}
        rows.append((f"P{i}", DAY, positive, draw.choice(["F", "M", None]), draw.choice([None, draw.uniform(0, 90)]), markers))
    return spark.createDataFrame(rows, SCHEMA)


def _loss(rows):
    return -sum(math.log(r.probabilidade if r.positivo else 1 - r.probabilidade) for r in rows) / len(rows)


def test_a_telling_marker_decides(spark):
    # Far values on both sides must not blur the limit between 1 and 2.
    panel = _panel(spark, 1200, 0.25, lambda d, p: 2.001 + d.expovariate(0.001) if p else 0.999 - d.expovariate(0.001))
    rows = predictions.virus_result_chances(panel).collect()
    assert len(rows) == 1200 and sum((r.probabilidade > 0.5) == r.positivo for r in rows) >= 0.95 * 1200


def test_noise_does_no_harm(spark):
    rows = predictions.virus_result_chances(_panel(spark, 1000, 0.1, lambda d, p: d.random())).collect()
    share = sum(r.positivo for r in rows) / len(rows)
    assert _loss(rows) <= 1.05 * -(share * math.log(share) + (1 - share) * math.log(1 - share))


def test_few_or_like_outcomes_still_get_a_chance(spark):
    alone = _panel(spark, 1, 1.0, lambda d, p: 1.0)
    assert [r.probabilidade for r in predictions.virus_result_chances(alone).collect()] == [0.5]
    same = predictions.virus_result_chances(_panel(spark, 30, 0.0, lambda d, p: 1.0)).collect()
    assert len(same) == 30 and all(0 < r.probabilidade < 0.5 for r in same)
    assert predictions.virus_result_chances(alone.limit(0)).collect() == []


def test_panel_of_given_tables(spark, sf_small):
    rows = predictions.predict_virus_result(spark, sf_small).collect()
    assert rows and all(r.probabilidade is not None and 0 <= r.probabilidade <= 1 for r in rows)
