import pytest

from stridesieve import Settings
from tests.frames import NAN


def test_defaults():
    settings = Settings()
    assert (settings.axis_min, settings.axis_max) == (-5, 5)
    assert settings.key_columns == ["event_epoch", "user_email"]
    assert settings.enforce_consent
    assert settings.consent_column == "share_with_research_as_of_date"
    assert (settings.alignment, settings.device_zone) == ("exact", "+11:00")


def test_duplicate_keys_accept_source_field_names():
    assert (
        Settings(duplicate_keys=("user", "timestamp")).key_columns
        == Settings().key_columns
    )


@pytest.mark.parametrize(
    "unusable",
    [
        {"alignment": "fuzzy"},
        {"axis_min": 6.0},
        {"axis_max": NAN},
        {"distance_max": 10},
        {"duplicate_keys": ()},
        {"duplicate_keys": ("serial_number",)},
        {"consent_purpose": "marketing"},
        {"tolerance_seconds": -1},
        {"device_zone": "Mars/Olympus"},
        {"device_zone": "+19:00"},
    ],
)
def test_invalid_settings_are_rejected(unusable):
    with pytest.raises(ValueError):
        Settings(**unusable)
