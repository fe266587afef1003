"""Raw arriving files read into the line shape.  The file contents are made
up for the tests, in the feeds' layouts."""

import os
import tempfile
from valora.plans.context import fresh_store
from valora.plans.contracts import load_contract_files

QUOTES = "VALUE_DATE;IDENTIFIER;PX_LAST\n2023-06-30;SKSW2 ICPL Curncy;0.0404\n2023-06-30;SKSW3 ICPL Curncy;0.0376\n"
CONTRACTS = ("ContractNo,ValueDate,BirthDate,Sex,VestingAge,Guarantee,PayPeriod,Table\n"
             "42341,2023-04-30,1973-04-30,F,65,1000,25,AP\n42342,2023-04-30,1963-04-30,M,65,1001,35,APG\n")


def _sheet() -> str:
    blank = ";" * 56
    rows = [blank, ";Main menu;Euro;Sweden" + ";" * 53,
            ";;EUR_31_05_2023_SWP_LLP_20_EXT_40_UFR_3.45;SE_31_05_2023_SWP_LLP_10_EXT_10_UFR_3.45" + ";" * 53,
            ";Coupon_freq;1;1" + ";" * 53, ";LLP;20;10" + ";" * 53, ";Convergence;40;10" + ";" * 53,
            ";UFR;3.45;3.45" + ";" * 53, ";alpha;0.11485;0.391017" + ";" * 53, ";CRA;10;10" + ";" * 53,
            ";VA" + ";" * 55]
    rows += [f";{y};0.0{300 + y};0.0{200 + y}" + ";" * 53 for y in range(1, 151)]
    rows += [blank] * 47
    return "\n".join(rows) + "\n"


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_contract_file_with_quotes_and_breaks_loads_and_a_wrong_type_rejects_the_file(spark):
    # Made-up file contents: odd text in quotes, then files with one wrong field, one field too many, and no record.
    header = CONTRACTS.splitlines()[0] + "\n"
    d = tempfile.mkdtemp(prefix="valora-files-")
    _write(d, "contracts_2023_04_30_1.csv", header + '1,2023-04-30,,"F, ""x""",65.5,1000,25,"A\r\nP\n"\n'
           '1,2023-04-30,,"F, ""x""",65.5,1000,25,"A\r\nP\n"\n,,1973-04-30," m",,,,""\n')
    _write(d, "contracts_2023_05_31_2.csv", header + "1,2023-05-31,1973-04-30,F,65,1000,25,AP\n2,2023-05-31,1973-04-30,F,65,10x0,25,AP\n")
    _write(d, "contracts_2023_06_30_3.csv", header + "1,2023-06-30,1973-04-30,F,65,1000,25,AP,more\n")
    _write(d, "contracts_2023_07_31_4.csv", header + "1,2023-07-32,1973-04-30,F,65,1000,2.5,AP\n")
    _write(d, "contracts_2023_08_31_5.csv", header)
    store = fresh_store(spark, "test-strict")
    rows = sorted((r.contract_no or 0, r.sex, str(r.vesting_age), r.table_code) for r in load_contract_files(spark, d, store).collect())
    assert rows == [(0, " m", "None", "")] + [(1, 'F, "x"', "65.5000", "A\r\nP\n")] * 2
    faults = {r.file_name[-5]: (r.line_no, r.reason, r.n_faults) for r in store.read("contract_file_faults").collect()}
    assert faults == {"2": (3, "guarantee", 1), "3": (2, "damaged record", 1), "4": (2, "value_date", 1)}
    assert store.read("contract_file_quarantine").count() == 4
