"""Stock transfers between locations. A lane is a (source, destination) pair."""
