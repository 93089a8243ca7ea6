"""A log of sequentially numbered, atomically written commit files."""

from bisect import bisect_left

from gaugeworks.files import Location


class CommitLog:
    """A folder of commit files named ``0``, ``1`` and so on, written in order by one writer."""

    def __init__(self, folder: Location):
        self._folder = folder

    def commit(self, version: int, content: str) -> None:
        """Write the next commit file."""
        self._mark(version).write_note(content)

    def note(self, version: int) -> str:
        return self._mark(version).read_note()

    def count(self) -> int:
        """Return the commit count, which is also the next version, without listing the folder."""
        upper_bound = 1
        while self._mark(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not self._mark(version).exists(),
        )

    def _mark(self, version: int) -> Location:
        return self._folder / str(version)
