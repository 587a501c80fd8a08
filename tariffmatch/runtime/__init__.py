"""What every job needs from the cluster: a session, a shared folder, size checks and hot-key handling."""
