"""The choice of bias damping against fitting every pair in plain Python."""

import math

import pytest

from ratewise.plans import event_log


def fitted_error(train, test, item_damping, user_damping):
    mu = sum(r[2] for r in train) / len(train)
    users, items = {}, {}
    for _ in range(10):
        for table, key, other, other_key, damping in ((items, 1, users, 0, item_damping), (users, 0, items, 1, user_damping)):
            sums = {}
            for row in train:
                total, n = sums.get(row[key], (0.0, 0))
                sums[row[key]] = total + row[2] - mu - other.get(row[other_key], 0.0), n + 1
            table.update({k: total / (damping + n) for k, (total, n) in sums.items()})
    return sum(abs(r - mu - users.get(u, 0) - items.get(i, 0)) for u, i, r, _ in test) / len(test)


def split(rows):
    train, test = [], []
    for user in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == user), key=lambda r: (r[3], r[1]))
        cut = math.ceil(0.8 * len(own))
        train, test = train + own[:cut], test + own[cut:]
    return train, test


def test_damping_is_chosen_on_validation_rows(spark, data_root):
    data = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in event_log.current(spark, data).select("user_id", "item_id", "rating", "rated_at").collect()]
    train, test = split(rows)
    fit, validation = split(train)
    errors = {(i, u): fitted_error(fit, validation, i, u) for i in (1, 5, 10, 25) for u in (1, 5, 10, 25)}
    best = min(errors, key=lambda pair: (round(errors[pair], 9), pair))
    got = {(r.item_damping, r.user_damping): r for r in event_log.tune_bias_damping(spark, data).collect()}
    assert {pair: r.validation_mae for pair, r in got.items()} == pytest.approx(errors)
    assert [pair for pair, r in got.items() if r.chosen] == [best] == [pair for pair, r in got.items() if r.test_mae is not None]
    assert got[best].test_mae == pytest.approx(fitted_error(train, test, *best))
