"""What every job needs from its surroundings: a session, a shared folder and a way to report problems."""
