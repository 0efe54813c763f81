"""Table versioning and branching: read, audit, restore and promote loads."""
