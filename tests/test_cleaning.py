"""The four cleaning jobs and the final roster against their SQL statements."""

from __future__ import annotations

import pytest

from tableclean.plans import cleaning
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (cleaning.clean_roster, cleaning.CLEAN_ROSTER_SQL),
    (cleaning.clean_weekly_log, cleaning.CLEAN_WEEKLY_LOG_SQL),
    (cleaning.clean_responses, cleaning.CLEAN_RESPONSES_SQL),
    (cleaning.clean_engagements, cleaning.CLEAN_ENGAGEMENTS_SQL),
    (cleaning.latest_valid_contact, cleaning.LATEST_VALID_CONTACT_SQL),
    (cleaning.roster_contact_join, cleaning.ROSTER_CONTACT_JOIN_SQL),
    (cleaning.dedup_identities, cleaning.DEDUP_IDENTITIES_SQL),
    (cleaning.dedup_identities_distinct_nulls, cleaning.DEDUP_IDENTITIES_DISTINCT_NULLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck_for(path), sql)
