"""Classification of bank transaction narrations into spend categories."""
