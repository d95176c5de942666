"""Exceptions for expected load failures."""


class LoadRefused(Exception):
    """The input rows violate a declared constraint. No rows were written."""


class ConcurrentWrite(Exception):
    """Another job changed the store after this one opened it. No table was changed."""


class MissingTable(LookupError):
    """The table does not exist in the store, usually because the job that populates it has not run yet."""

    def __init__(self, name: str, location: str):
        super().__init__(f"there is no table {name} in {location}")
