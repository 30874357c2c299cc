"""Mappings from column names to the Spanish headers used in ERP import and export files."""

EMPLOYEE_HEADER = {
    "name": "Nombre",
    "email": "Correo electrónico",
    "phone": "Teléfono",
    "job_title": "Puesto de trabajo",
    "department": "Departamento",
}

CATALOGUE_HEADER = {
    "product_name": "Nombre",
    "category": "Categoría",
    "list_price": "Precio",
    "available": "Disponible",
    "description": "Descripción",
}

STOCKED_CATALOGUE_HEADER = {**CATALOGUE_HEADER, "type": "Tipo"}

_ORDER_HEADER = {
    "product_name": "Producto",
    "quantity": "Cantidad",
    "unit_price": "Precio Unitario",
    "total_price": "Precio Total",
    "order_date": "Fecha Orden",
}

PURCHASE_HEADER = {"vendor_name": "Proveedor", **_ORDER_HEADER}

SALES_HEADER = {"customer_name": "Cliente", **_ORDER_HEADER}
