"""Learning card types from the folded edits."""

import os

from cardmill.jobs.models import classify_card_type


def test_predictions_start_from_the_folded_cards(spark, data_root):
    found = classify_card_type(spark, os.path.join(data_root, "sf0.01"))
    assert found.count() == found.select("card_key").distinct().count() > 0
    assert not [f for f in found.inputFiles() if "card_edits" in f]
