import pytest

from adlake.functions.headers import HeaderCollision, canonical_names, clean_name, clean_names


def test_clean_names():
    assert clean_name("is_clicked (0/1)") == "is_clicked_0_1"
    assert clean_name("placement (сайт/приложение/соцсеть)") == "placement_сайт_приложение_соцсеть"
    assert clean_name(" User ID ") == "User_ID"
    assert clean_name("__a__b__") == "a_b"
    assert clean_name("???") == "???"


def test_collision_names_both():
    with pytest.raises(HeaderCollision, match="b c.*b-c"):
        clean_names(["a", "b c", "b-c"])


def test_canonical_renames_ignore_case():
    raw = ["banner_id", "TIMESTAMP", "Placement (сайт/приложение/соцсеть)", "is_clicked (0/1)"]
    assert canonical_names("banner_shows", raw) == ["banner_id", "event_timestamp", "placement", "is_clicked"]
    assert canonical_names("app_installs", ["user_id", "source (баннер / органика / другое)"]) == ["user_id", "source"]
    assert canonical_names("ad_campaigns", ["timestamp"]) == ["timestamp"]
