"""DataFrame operators over entity x month panels."""
