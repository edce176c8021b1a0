"""Almoner: a contract-driven warehouse for social-aid payments, built on Spark DataFrames and streams."""

from almoner.contract import Contract, ContractError
from almoner.plans.models import Models
from almoner.runs import Mode, Run
from almoner.session import get_session
from almoner.sources.dataset import Dataset
from almoner.storage.warehouse import Warehouse

__all__ = [
    "Contract",
    "ContractError",
    "Dataset",
    "Mode",
    "Models",
    "Run",
    "Warehouse",
    "get_session",
]
