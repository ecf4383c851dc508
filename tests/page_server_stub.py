"""A file-backed stand-in for the annotation server, made up for the tests."""

import json
import os

TOTAL = 450


def fetch(namespace, version_id, limit, offset):
    if os.environ.get("BOXDATA_TEST_FAIL_OFFSET") == str(offset):
        raise RuntimeError(f"fetch failed at offset {offset}")
    files = [{"url": f"objstore://test/{version_id}/{i}.png", "name": f"{i}.png",
              "tags": [{"id": 1, "name": 'a, "b"', "annotations": [
                  {"boundingPoly": [{"x": 0.1, "y": 0.2}, {"x": 0.3, "y": 0.4}]}]}]}
             for i in range(offset, min(offset + limit, TOTAL))]
    return json.loads(json.dumps({"data": {"total": TOTAL, "files": files}}))
