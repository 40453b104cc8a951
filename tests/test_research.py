"""The research extract against SQL without its ids, and what must not be found in any written table."""

import json
from collections import Counter, defaultdict

from carebase.plans.reference_sql import reference_sql
from carebase.plans.research import research_extract
from tests.oracle import duck


def _histories(rows):
    """How often each whole history occurs, whatever the id in its first column."""
    by_id = defaultdict(list)
    for subject, *visit in map(tuple, rows):
        by_id[subject].append(tuple(visit))
    return Counter(tuple(sorted(visits, key=str)) for visits in by_id.values())


def test_visits_of_common_patients(spark, odd_dir, tmp_path):
    visits = research_extract(spark, odd_dir, output_dir=str(tmp_path)).collect()
    want = duck(odd_dir).execute(reference_sql("research_extract")).fetchall()
    assert want and _histories(visits) == _histories(want)
