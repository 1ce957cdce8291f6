import pytest
from starcast.models.settings import BoostingSetting, ForestSetting, sample_trials


def test_sampled_trials_are_reproducible_and_cover_search_space():
    assert (
        sample_trials(ForestSetting)
        == sample_trials(ForestSetting)
        != sample_trials(ForestSetting, seed=1)
    )
    assert list(sample_trials(BoostingSetting)) == list(range(1, 21))

    def sample_values(setting_cls, param_name: str) -> set:
        return {
            getattr(setting, param_name)
            for setting in sample_trials(setting_cls, 3000).values()
        }

    assert sample_values(ForestSetting, "n_trees") == set(range(1, 100))
    assert sample_values(ForestSetting, "max_depth") == set(range(2, 40))
    assert sample_values(ForestSetting, "min_split") == set(range(10, 30))
    assert sample_values(ForestSetting, "max_features") == {"sqrt", "log2", "all"}
    assert sample_values(BoostingSetting, "n_stages") == set(range(20, 100))
    assert sample_values(BoostingSetting, "max_depth") == set(range(2, 50))
    assert sample_values(BoostingSetting, "criterion") == {
        "friedman_mse",
        "squared_error",
    }
    assert all(
        0.1 <= rate <= 0.2 for rate in sample_values(BoostingSetting, "learning_rate")
    )
