"""The shop's request flows and the order of their steps.

Every request is a fixed sequence of actions emitted by the services. ``flow`` names the
kind of request, ``step`` (from 0) the position of an action inside it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flow name -> its actions in step order. A product request stops after step 2 unless
# the reply is Valid, in which case the linked-products lookup (steps 3 and 4) follows.
FLOW_STEPS: dict[str, tuple[str, ...]] = {
    "login": ("LoginReq", "LoginDbReq", "LoginRep"),
    "logout": ("LogoutReq", "LogoutDbReq", "LogoutRep"),
    "product": (
        "CatalogProductReq",
        "CatalogProductDbReq",
        "CatalogProductDbRep",
        "CatalogLinkedProductsDbReq",
        "CatalogLinkedProductsDbRep",
    ),
    "catalog": ("CatalogReq", "CatalogDbReq", "CatalogDbRep"),
    "cart_action": ("CardActionReq", "CardActionRedisReq", "CardActionRedisRep"),
    "cart_list": ("CardListReq", "CardListRedisReq", "CardListRedisRep"),
    "order": ("OrderActionReq", "OrderActionDbReq", "OrderActionDbRep"),
    "payment": ("PaymentReq", "PaymentCredentialsReq", "PaymentCredentialsRep"),
}

ACTION_FLOW: dict[str, tuple[str, int]] = {
    action: (flow, step) for flow, actions in FLOW_STEPS.items() for step, action in enumerate(actions)
}

# Actions a user sees as a page: the catalog, a product page and the cart listing.
PAGE_VIEW_ACTIONS = ("CatalogReq", "CatalogProductReq", "CardListReq")

# Flows that need an open login session (everything but logging in and out).
SESSION_FLOWS = ("catalog", "product", "cart_action", "cart_list", "order", "payment")


def flow_of(action: Column) -> Column:
    """Flow name of an action; null for an unknown action."""
    expr = None
    for name, (flow, _) in ACTION_FLOW.items():
        expr = F.when(action == name, F.lit(flow)) if expr is None else expr.when(action == name, F.lit(flow))
    return expr


def step_of(action: Column) -> Column:
    """Step number (from 0) of an action inside its flow; null for an unknown action."""
    expr = None
    for name, (_, step) in ACTION_FLOW.items():
        lit = F.lit(step).cast("int")
        expr = F.when(action == name, lit) if expr is None else expr.when(action == name, lit)
    return expr
