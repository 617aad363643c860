import collections
from citysense.plans.observations import enriched_rows
from citysense.sources.registry import text_range_predicates


def test_range_predicates_cover_every_key_once():
    preds = text_range_predicates("k", ["b", "a", "c"])
    assert preds == ['"k" < \'a\'', '"k" >= \'a\' AND "k" < \'b\'',
                     '"k" >= \'b\' AND "k" < \'c\'', '"k" >= \'c\'', '"k" IS NULL']


def test_credentials_come_from_the_environment(monkeypatch):
    from citysense.sources.registry import credentials_from_env
    # Credentials made up for the test.
    monkeypatch.setenv("DB_USER", "reader")
    monkeypatch.setenv("DB_PWD", "not-a-real-password")
    assert credentials_from_env() == {"user": "reader", "password": "not-a-real-password"}
    monkeypatch.delenv("DB_USER")
    monkeypatch.delenv("DB_PWD")
    assert credentials_from_env() == {}
