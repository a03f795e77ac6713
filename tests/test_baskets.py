"""Games bought together, with one basket far larger than the others. All purchases are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import permutations

from ledgerlake.operators import baskets


def test_large_baskets_match_brute_force(spark):
    rng = random.Random(2)
    day = dt.date(2025, 7, 1)
    bought = {(user, day + dt.timedelta(days=rng.randrange(2))): rng.sample(range(400), rng.randint(1, 6)) for user in range(150)}
    bought[999, day], bought[998, day] = list(range(350)), list(range(100, 205))
    items = spark.createDataFrame([(*key, game) for key, games in bought.items() for game in games], "user_id long, transaction_date date, game_id long")
    pairs = Counter(pair for games in bought.values() for pair in permutations(games, 2))
    total = Counter(game for games in bought.values() for game in games)
    want = {}
    for (game, other), n in sorted(pairs.items(), key=lambda p: (p[0][0], -p[1], p[0][1])):
        want.setdefault(game, []).append((other, n, n / total[game]))
    found = {}
    for r in baskets.games_bought_together(items, k=4).orderBy("game_id", "rank").collect():
        found.setdefault(r.game_id, []).append((r.other_game_id, r.baskets, r.share))
        assert r["rank"] == len(found[r.game_id])
    assert found == {game: rows[:4] for game, rows in want.items()}
