"""Synthetic game data with concept drift that requires the saved model to be replaced."""

from __future__ import annotations

from datetime import date, timedelta

from tests.comparison import tuples
from tests.made_up import event, install, report_row, saved_model, stump, write_tables
from weektwo.settings import TrainingConfig

FAST_TRAINING = TrainingConfig(folds=2, depths=(1, 2), leaf_caps=(4,))
DAYS = [date(2024, 4, 14) + timedelta(n) for n in range(11)]
LAST_STORED = date(2024, 4, 1)


def write_drifting_game(folder, history: bool = True, model: bool = True) -> str:
    """Write tables for a game whose saved model predicts that players above level 4 are retained.

    The model is correct for the first install date only. In the historical data and from the
    second date onward, players at or below level 4 are retained instead.
    """
    installs, plays = [], []
    for day_idx, day in enumerate([*DAYS[:4], DAYS[-1]]):
        for level in range(10):
            user_id = 100 * day_idx + level
            installs.append(install(user_id, day))
            plays.append(event(user_id, day, level=level))
            if (level > 4) == (day_idx == 0):
                plays.append(event(user_id, day + timedelta(7)))
    history_rows = [
        report_row(1000 + n, LAST_STORED, retained=n % 10 < 5, level_max=n % 10)
        for n in range(100)
    ]
    return write_tables(
        folder,
        player_install_date=installs,
        play_levels=plays,
        stored_report=history_rows * history
        + [report_row(7, DAYS[1], app_name="other")],
        saved_models=[saved_model(1, version=3)] * model,
        tree_nodes=stump(1, "level_max") * model,
    )


def model_versions(store):
    return sorted(
        version for (version,) in tuples(store.catalog().select("model_version"))
    )
