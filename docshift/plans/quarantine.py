"""A migration that holds back only the parents that break a source rule.

The gate stops a whole run for one bad row.  Here every violation is traced to the parents that it
concerns, through shared child keys too.  Those keep their present documents and go to a quarantine with the rules
that they break; all others are migrated.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.mapping import ORDERS, DocumentMapping
from docshift.operators.documents import filter_active, stored_form
from docshift.operators.mutations import upsert_documents
from docshift.operators.quality import broken_rules, check_orphans
from docshift.plans.build import assemble_documents
from docshift.session import phase, write_table

log = logging.getLogger("docshift")


def quarantine_and_migrate(parents: DataFrame, children: DataFrame, target: DataFrame, out_path: str, m: DocumentMapping = ORDERS) -> DataFrame:
    """(parent key, broken_rules, item_count, order_total) per parent that isn't deleted; the last two are null where it is held back.

    Writes four tables: the new target at ``out_path``, and beside it the verdicts (``-judged``), all rows of
    the parents held back with their broken rules (``-held``) and the active children of no parent (``-orphans``).
    """
    with phase("judge"):
        judged = write_table(broken_rules(parents, children, m), f"{out_path}-judged")
    held = judged.where(F.size("broken_rules") > 0)
    with phase("quarantine"):
        write_table(parents.join(held, m.parent_key), f"{out_path}-held")
        known = parents.select(F.col(m.parent_key).alias(m.child_parent_key)).distinct()
        write_table(check_orphans(filter_active(children, m.delete_flag), known, m.child_parent_key), f"{out_path}-orphans")
    with phase("migrate"):
        passed = judged.where(F.size("broken_rules") == 0).select(m.parent_key)
        docs = write_table(assemble_documents(parents.join(passed, m.parent_key, "left_semi"), children, m), f"{out_path}-built")
        write_table(upsert_documents(target.select(*m.document_fields), stored_form(docs), keys=docs.select("_id")), out_path)
    built = docs.select(F.col("_id").alias(m.parent_key), F.size(m.field_of("children")).cast("bigint").alias("item_count"), F.col(m.field_of("total")).alias("order_total"))
    return judged.join(built, m.parent_key, "left")
