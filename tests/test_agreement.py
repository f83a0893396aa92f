"""Test agreement scores between labelings against brute-force counting of all customer pairs."""

from itertools import combinations

import numpy as np
import pandas as pd

from tests.support import assert_same_rows
from tillwise.operators import agreement
from tillwise.runtime import create_local_dataframe
from tillwise.sources.tables import SCHEMAS


def reference_agreement_scores(labels_a, labels_b):
    if min(len(set(labels_a)), len(set(labels_b))) < 2:
        return None, None
    pairs = np.triu_indices(len(labels_a), 1)
    same_in_a, same_in_b = (
        (labels[:, None] == labels)[pairs] for labels in (labels_a, labels_b)
    )
    expected_index = same_in_a.mean() * same_in_b.mean()
    adjusted_rand = ((same_in_a & same_in_b).mean() - expected_index) / (
        (same_in_a.mean() + same_in_b.mean()) / 2 - expected_index
    )
    joint = pd.crosstab(labels_a, labels_b, normalize=True).values
    marginals = joint.sum(axis=1), joint.sum(axis=0)
    mutual_info = (
        joint[joint > 0] * np.log((joint / np.outer(*marginals))[joint > 0])
    ).sum()
    return adjusted_rand, mutual_info / np.mean(
        [-(probs * np.log(probs)).sum() for probs in marginals]
    )


def test_agreement_for_equivalent_independent_and_degenerate_labelings(spark):
    labelings = {
        "a": {1: 0, 2: 0, 3: 1, 4: 1, 5: -1},
        "Z": {1: 7, 2: 7, 3: 2, 4: 2, 5: 2},
        "é": {1: 0, 2: 1, 3: 0, 4: 1},
        "lone": {8: 1, 9: 2},
        "lone too": {8: 4, 9: 3},
        "noise": {8: -1},
    }
    rows = [
        (customer_id, name, label)
        for name, labels in labelings.items()
        for customer_id, label in labels.items()
    ]
    expected = [
        ("Z", "a", 5, 4, 1.0, 1.0),
        ("Z", "é", 4, 4, -0.5, 0.0),
        ("a", "é", 4, 4, -0.5, 0.0),
        ("lone", "lone too", 2, 2, 1.0, 1.0),
        ("lone", "noise", 1, 0, None, None),
        ("lone too", "noise", 1, 0, None, None),
    ]
    assert_same_rows(
        agreement.compute_pairwise_agreement(
            create_local_dataframe(spark, rows, SCHEMAS["customer_labels"])
        ),
        expected,
    )
