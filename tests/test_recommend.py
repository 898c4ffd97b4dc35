"""Title recommendations on made-up viewers and on the service's tables."""

from collections import Counter, defaultdict

from tests.events import click_events, watched
from viewlytics.operators.recommend import title_recommendations, watched_titles
from viewlytics.sources.tables import click_events as table


def by_viewer(frame):
    found = defaultdict(list)
    for r in frame.orderBy("userId", "rank").collect():
        found[r.userId].append((r["rank"], r.realtitle, r.score))
    return found


def check(found, known, titles, n):
    assert found.keys() == {u for u, seen in known.items() if len(seen) < len(titles)}
    for user, rows in found.items():
        assert [rank for rank, *_ in rows] == list(range(1, min(n, len(titles - known[user])) + 1))
        assert len({t for _, t, _ in rows}) == len(rows) and not {t for _, t, _ in rows} & known[user]
        scores = [score for *_, score in rows]
        assert scores == sorted(scores, reverse=True)


def test_tastes_are_learned(spark):
    """Viewers of one genre are offered the titles of that genre that they lack."""
    rows = []
    for u in range(60):
        genre = "Crime" if u % 2 else "Comedy"
        rows += [watched(f"{genre} {i} - 1", user=f"u{u}") for i in range(8) if (u // 2 + i) % 4]
    rows += [watched(f"{g} {i} - 1", user="all") for g in ("Crime", "Comedy") for i in range(8)]
    rows += [watched("Crime 1", user=None), watched(None, user="u1"), watched("New - 1", ts="2025-06-20T10:00:00", user="u1")]
    found = by_viewer(title_recommendations(click_events(spark, rows), n=2))
    assert "all" not in found and len(found) == 60
    right = [t.startswith("Crime" if int(u[1:]) % 2 else "Comedy") for u, rows in found.items() for _, t, _ in rows]
    assert sum(right) >= 0.9 * len(right)
    assert title_recommendations(click_events(spark, rows).limit(0)).collect() == []


def test_recommendations_keep_up_with_the_most_popular_titles(spark, data_dir):
    """Of viewers who later watch a title new to them, at least half as many find it here as among the most viewed."""
    events, as_of = table(spark, f"{data_dir}/sf0.1"), "2025-06-15"
    known, later, viewers = defaultdict(set), defaultdict(set), defaultdict(set)
    for user, title, day in watched_titles(events).distinct().collect():
        if str(day) <= as_of:
            known[user].add(title)
            viewers[title].add(user)
        else:
            later[user].add(title)
    found = by_viewer(title_recommendations(events, as_of))
    check(found, known, set(viewers), 10)
    popular = sorted(viewers, key=lambda t: (-len(viewers[t]), t))
    hits = Counter()
    for user in known:
        if new := (later[user] & viewers.keys()) - known[user]:
            hits["viewers"] += 1
            hits["popular"] += bool(new & set([t for t in popular if t not in known[user]][:10]))
            hits["found"] += bool(new & {t for _, t, _ in found[user]})
    assert hits["viewers"] >= 100 and hits["found"] >= hits["popular"] / 2, hits
