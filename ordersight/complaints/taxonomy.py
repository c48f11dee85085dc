"""The eight complaint categories."""

from ordersight.sources.marketplace import Marketplace
from ordersight.sources.schemas import SCHEMAS, ddl
from ordersight.sources.storage import local_table

OVERDUE, SHORT_SHIPMENT, WRONG_ARTICLE, DAMAGED, FAKE, SHODDY, SUPPORT, NO_REASON = (
    CATEGORY_IDS
) = range(1, 9)

# Sentinel label for reviews whose classification failed. It has no row in the taxonomy.
UNCATEGORIZED = 0
UNCATEGORIZED_NAME = "Uncategorized (parse error)"

# For marketplaces without their own taxonomy. Fields: id, English name, Portuguese name, description, keywords.
STARTER_TAXONOMY = (
    (
        OVERDUE,
        "Overdue",
        "Atrasado",
        "It came late, or not at all.",
        ["atrasou", "atrasado", "nunca chegou"],
    ),
    (
        SHORT_SHIPMENT,
        "Short",
        "Parcial",
        "Part of the order is absent.",
        ["faltou", "faltaram", "recebi apenas"],
    ),
    (
        WRONG_ARTICLE,
        "Wrong",
        "Errado",
        "Something else was sent.",
        ["errado", "errada", "outro modelo", "outra cor"],
    ),
    (
        DAMAGED,
        "Damaged",
        "Avariado",
        "It came broken or does not work.",
        ["amassado", "danificado", "não funciona"],
    ),
    (
        FAKE,
        "Fake",
        "Falso",
        "It is not what the listing claims.",
        ["falso", "falsa", "imitação"],
    ),
    (
        SHODDY,
        "Shoddy",
        "Malfeito",
        "It is as listed, but badly made.",
        ["frágil", "malfeito", "má qualidade"],
    ),
    (
        SUPPORT,
        "Support",
        "Atendimento",
        "No answer, or no refund.",
        ["reembolso", "atendimento", "sem resposta"],
    ),
    (
        NO_REASON,
        "No reason",
        "Sem motivo",
        "Displeasure that names no cause.",
        ["horrível", "nunca mais"],
    ),
)


def with_starter_taxonomy(market: Marketplace) -> Marketplace:
    """Return the marketplace with the starter taxonomy. Labels from this limited keyword set persist in the log."""
    taxonomy = local_table(
        market.spark, STARTER_TAXONOMY, ddl(SCHEMAS["complaint_taxonomy"])
    )
    return market.with_tables(complaint_taxonomy=taxonomy)
