"""A small landing zone of files built by the tests."""

from __future__ import annotations

import gzip
import json
import os


def event_line(user="u1", event="Watched Video", ts="2025-05-01T10:00:00", title="A - 1", length=10, **extra):
    record = {"event": event, "timestamp": ts, "type": "track", "sentAt": ts,
              "context": {"page": {"title": title}, "traits": {"platform": "WEB"}},
              "properties": {"video_length": length}}
    if user is not None:
        record["userId"] = user
    for path, value in extra.items():
        node = record
        *parents, leaf = path.split(".")
        for p in parents:
            node = node.setdefault(p, {})
        node[leaf] = value
    return json.dumps(record, separators=(",", ":"))


def write_file(root: str, folder: str, name: str, lines: list[str]) -> str:
    directory = os.path.join(root, folder)
    os.makedirs(directory, exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if name.endswith(".gz"):
        data = gzip.compress(data)
    path = os.path.join(directory, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def build(root: str) -> None:
    """Two dated folders with good, odd and bad lines, plus hidden files and folders that must be skipped."""
    write_file(root, "2025-05-01", "a.json.gz", [
        event_line(user="u1"),
        event_line(user="u2", ts="2025-05-01T11:00:00Z"),
        "{'event':'Watched Video','userId':'u3','timestamp':'2025-05-01T12:00:00'}",
        '{"event":"Watched Video","userId":"u4","timestamp":"2025-05-01T12:00:00","properties":{"video_length":"7"}}',
        '{"event":"Watched Vid',
        "",
        "   ",
    ])
    write_file(root, "2025-05-02", "b.json", [
        event_line(user=None, ts="2025-05-02T09:00:00"),
        event_line(user="u5", ts="junk"),
        '{"userId":"u6","timestamp":"2025-05-02T09:00:00"}',
        event_line(user="u7", ts="2025-05-01T23:00:00", **{"properties.playback_session_id": "s1"}),
    ])
    write_file(root, "2025-05-02", "._b.json", ["\x00\x01junk"])
    write_file(root, "2025-05-02", ".DS_Store", ["junk"])
    write_file(root, "_tmp", "c.json", [event_line(user="u9")])
    write_file(root, "notes", "d.json", [event_line(user="u9")])
