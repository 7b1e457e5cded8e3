"""``python -m triagekit --input ... --output ... --reports ... --answers ...`` runs the preparation job."""

from triagekit.plans.dataset import main

main()
