"""Made-up rows for tests: the columns every record needs, with defaults."""

import datetime
import json

WHEN = datetime.datetime(2020, 1, 1)


def canon(id_canon, **columns):
    return {"id_canon": id_canon, "status": "online"} | columns


def bishop(id_bishop, **columns):
    return {"id_bishop": id_bishop, "ready": 1} | columns


def member(person_id, **columns):
    """A person of the register; its item has ten times its number."""
    return {"person_id": person_id, "item_id": 10 * person_id, "deleted": False, "item_status": "online",
            "changed_at": WHEN} | columns


def number(person_id, gsn, number_id=None, deleted=False):
    return {"number_id": number_id or person_id, "item_id": 10 * person_id, "gsn": gsn, "deleted": deleted, "created_at": WHEN}


def register_office(office_id, person_id, **columns):
    return {"office_id": office_id, "person_id": person_id, "role_name": "Domherr", "deleted": False, "changed_at": WHEN} | columns


def source_office(office_id, person_id, kind="canon", **columns):
    return {"office_id": office_id, "person_id": person_id, "person_kind": kind, "role_name": "Domherr"} | columns


def monastery(object_id, name, locations=()):
    """The fetched document of an institution."""
    body = {"id": object_id, "name": name, "status": "online", "locations": list(locations)}
    return {"doc_id": object_id, "endpoint": "monastery", "object_id": str(object_id), "fetched_at": WHEN,
            "http_status": 200, "body": json.dumps(body)}
