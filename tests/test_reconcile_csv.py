"""Type checks of CSV extracts against brute-force expectations on made-up files."""

import os

from sanitas.plans import reconcile
from sanitas.plans.register import SPECS

# Made-up extract rows; a few fields are deliberately broken.
PEOPLE = [
    "person_id,first_name,last_name,dob,gender,postcode,phone,email,extract_date",
    "1,Ann,Lee,1980-03-07,F,0800,0400000001,a@x.org,2022-01-01",
    "2,Bo,Ng,1990-13-01,M,2000,0400000002,b@x.org,2022-01-01",
    "x3,Cy,Oh,1991-01-01,U,0812,,c@x.org,2022-01-02",
    "4,Di,Po,,F,,0400000004,,2022-01-02",
]
VACCINES = ["vaccine_id,vaccine_name,manufacturer", "101,Alpha,Maker A", "102,Beta,"]
EPISODES = [
    "vaccination_id,person_id,vaccine_id,vaccination_date,site,provider,lot_number,extract_date",
    "10,1,101,2022-01-01,Clinic,Dr A,L1,2022-01-01",
    "11,2,1O2,2022-01-01,Clinic,Dr A,L1,2022-01-01",
]
STATUSES = ["status_id,vaccination_id,vaccine_status,extract_date", "20,10,Completed,2022-01-02"]


def _folder(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _extracts(root):
    _folder(root, "person", PEOPLE)
    _folder(root, "vaccine", VACCINES)
    _folder(root, "episode", EPISODES)
    _folder(root, "status", STATUSES)


def test_rejects_list_every_failing_field(spark, scratch):
    _extracts(scratch)
    got = {(r.table_name, r.record_key, r.column_name, r.value, r.reason)
           for r in reconcile.typed_load_rejects(spark, scratch).collect()}
    assert got == {
        ("person", "2", "dob", "1990-13-01", "bad_value"),
        ("person", "x3", "person_id", "x3", "bad_value"),
        ("episode", "11", "vaccine_id", "1O2", "bad_value"),
        ("status", None, "date_given", None, "missing_column"),
    }


def test_inference_loss_counts_altered_values(spark, scratch):
    _extracts(scratch)
    loss = {(r.table_name, r.column_name): r for r in reconcile.inferred_type_loss(spark, scratch).collect()}
    postcode = loss[("person", "postcode")]
    # Brute force: a value is altered when its text does not survive the inferred type.
    values = [line.split(",")[5] for line in PEOPLE[1:] if line.split(",")[5]]
    if postcode.inferred_type in ("int", "bigint"):
        altered = [v for v in values if str(int(v)) != v]
    else:
        altered = []
    assert postcode.n_values == len(values) and postcode.n_altered == len(altered)
    assert set(loss) == {(t, c) for t, s in SPECS.items() for c in s.column_names if not (t == "status" and c == "date_given")}
