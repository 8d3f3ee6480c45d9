"""The 21 batch operators by operation name."""

from __future__ import annotations

from depotline.operators import logistics, registry, staffing

OPERATORS = {
    "add_owner": registry.add_owner,
    "add_employee": registry.add_employee,
    "add_driver_role": registry.add_driver_role,
    "add_worker_role": registry.add_worker_role,
    "add_product": registry.add_product,
    "add_van": registry.add_van,
    "add_business": registry.add_business,
    "add_service": registry.add_service,
    "add_location": registry.add_location,
    "start_funding": registry.start_funding,
    "hire_employee": staffing.hire_employee,
    "fire_employee": staffing.fire_employee,
    "manage_service": staffing.manage_service,
    "takeover_van": staffing.takeover_van,
    "load_van": logistics.load_van,
    "refuel_van": logistics.refuel_van,
    "drive_van": logistics.drive_van,
    "purchase_product": logistics.purchase_product,
    "remove_product": registry.remove_product,
    "remove_van": registry.remove_van,
    "remove_driver_role": registry.remove_driver_role,
}
