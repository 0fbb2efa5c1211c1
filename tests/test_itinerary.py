"""Itinerary order against a brute-force ordering of small invented legs."""

import datetime as dt


from spendtrail.functions.text import collated_key
from spendtrail.operators.silver import KEY
from spendtrail.plans.legs import itinerary_order

D = dt.date
# Made-up legs: trip A has three unnumbered legs on one day chaining X->Y->Z->W.
LEGS = [
    (1, "A", None, D(2025, 3, 1), "Y", "Z", D(2025, 3, 1)),
    (2, "A", None, D(2025, 3, 1), "X", "Y", D(2025, 3, 1)),
    (3, "A", None, D(2025, 3, 1), "Z", "W", D(2025, 3, 1)),
    (4, "B", 1, D(2025, 4, 2), "P", "Q", D(2025, 4, 2)),
    (5, "B", None, D(2025, 4, 5), "Q", "P", D(2025, 4, 5)),
    (6, "B", None, None, "R", "S", None),
]


def brute(legs):
    out = {}
    for trip in {l[1] for l in legs}:
        mine = [l for l in legs if l[1] == trip]
        arrivals = {l[5].upper() for l in mine}

        def key(l):
            return ((l[3] is None, l[3] or D.min), l[4].upper() in arrivals, (l[6] is None, l[6] or D.min),
                    (l[2] is None, l[2] or 0), l[0])
        for pos, l in enumerate(sorted(mine, key=key), start=1):
            out[l[0]] = pos
    return out


def test_itinerary_positions(spark):
    df = spark.createDataFrame(LEGS, "id_trecho long, id_viagem string, sequencia_trecho int, origem_data date, "
                                     "origem_cidade string, destino_cidade string, destino_data date")
    df = df.withColumn(KEY, collated_key("id_viagem"))
    got = {r.id_trecho: (r.posicao_inferida, r.destino_anterior) for r in itinerary_order(df).collect()}
    want = brute(LEGS)
    assert {k: v[0] for k, v in got.items()} == want
    assert got[1][1] == "Y" and got[3][1] == "Z" and got[2][1] is None
